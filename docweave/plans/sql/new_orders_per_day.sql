-- Inserted orders per commit day and restaurant.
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
)
SELECT DATE '1970-01-01' + ((js->'source'->>'ts_ms')::BIGINT // 86400000)::INT AS day,
       (js->'after'->>'restaurant_id')::BIGINT AS restaurant_id, count(*) AS inserted,
       sum((js->'after'->>'total_amount')::BIGINT)::BIGINT AS amount
FROM ok WHERE topic = 'postgres.public.order' AND op = 'c' GROUP BY 1, 2
