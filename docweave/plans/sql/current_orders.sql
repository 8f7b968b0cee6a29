-- Orders after the whole feed.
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
), ch AS (
  SELECT coalesce(js->'after'->>'id', js->'before'->>'id')::BIGINT AS id, "offset", op, js
  FROM ok WHERE topic = 'postgres.public.order'
), last AS (SELECT id, arg_max(op, "offset") AS op, arg_max(js->'after', "offset") AS a FROM ch GROUP BY id)
SELECT * FROM food_order f WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.id = f.id)
UNION ALL
SELECT id, a->>'name', (a->>'customer_id')::BIGINT, (a->>'restaurant_id')::BIGINT, (a->>'supplier_id')::BIGINT,
       DATE '1970-01-01' + (a->>'order_date')::INT, DATE '1970-01-01' + (a->>'payment_date')::INT,
       DATE '1970-01-01' + (a->>'delivery_date')::INT, a->>'description', (a->>'total_amount')::INT,
       a->>'currency', (a->>'supply_order')::BOOLEAN
FROM last WHERE op <> 'd'
