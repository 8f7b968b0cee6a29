-- Updates that change a child's parent column.
WITH rec AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", key, value, timestamp FROM change_feed
), env AS (
  SELECT topic, partition, "offset", timestamp, key, value,
         CASE WHEN json_valid(try(decode(value))) THEN try(decode(value))::JSON END AS js
  FROM rec WHERE value IS NOT NULL
), ok AS (
  SELECT *, js->>'op' AS op, split_part(topic, '.', 3) AS tbl FROM env
  WHERE js IS NOT NULL AND json_type(js) = 'OBJECT' AND js->>'op' IN ('r', 'c', 'u', 'd')
    AND (js->>'op' NOT IN ('u', 'd') OR coalesce(json_type(js->'before'), '') = 'OBJECT')
    AND (js->>'op' NOT IN ('r', 'c', 'u') OR coalesce(json_type(js->'after'), '') = 'OBJECT')
), u AS (
  SELECT *, CASE tbl WHEN 'dish' THEN 'restaurant_id' WHEN 'dish_ingredient' THEN 'dish_id' ELSE 'customer_id' END AS col
  FROM ok WHERE op = 'u' AND tbl IN ('order', 'customer_address', 'payment_method', 'reviews_dish',
                                     'restaurant_review', 'dish', 'dish_ingredient')
)
SELECT topic, partition, "offset", tbl AS "table", (js->'after'->>'id')::BIGINT AS pk, col AS "column",
       (js->'before'->>col)::BIGINT AS old_parent, (js->'after'->>col)::BIGINT AS new_parent,
       (js->'source'->>'ts_ms')::BIGINT AS commit_ms
FROM u WHERE (js->'before'->>col)::BIGINT IS DISTINCT FROM (js->'after'->>col)::BIGINT
