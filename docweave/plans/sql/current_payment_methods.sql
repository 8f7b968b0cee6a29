-- Payment methods after the whole feed, starting from no rows.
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
), pm AS (
  SELECT coalesce(js->'after'->>'id', js->'before'->>'id')::BIGINT AS id, "offset", op, js
  FROM ok WHERE topic = 'postgres.public.payment_method'
), last AS (SELECT id, arg_max(op, "offset") AS op, arg_max(js, "offset") AS js FROM pm GROUP BY id)
SELECT id, (js->'after'->>'customer_id')::BIGINT AS customer_id, js->'after'->>'name' AS name FROM last WHERE op <> 'd'
