-- Customer and address records of one customer captured less than 30 days apart.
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
), loose AS (
  SELECT * FROM env WHERE js IS NOT NULL AND json_type(js) = 'OBJECT' AND coalesce(json_type(js->'after'), '') = 'OBJECT'
)
SELECT c."offset" AS customer_offset, c.partition AS customer_partition, a."offset" AS address_offset,
       a.partition AS address_partition, (c.js->'after'->>'id')::BIGINT AS customer_id,
       (a.js->'after'->>'id')::BIGINT AS address_id, c.timestamp AS customer_time, a.timestamp AS address_time
FROM loose c JOIN loose a
  ON c.topic = 'postgres.public.customer' AND a.topic = 'postgres.public.customer_address'
 AND (a.js->'after'->>'customer_id')::BIGINT = (c.js->'after'->>'id')::BIGINT
 AND a.timestamp > c.timestamp - INTERVAL 30 DAY AND a.timestamp < c.timestamp + INTERVAL 30 DAY
