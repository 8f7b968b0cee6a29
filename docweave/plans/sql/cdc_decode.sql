-- Signed row changes, one per before or after image.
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
), imgs AS (
  SELECT *, 1 AS image, '+I' AS kind, 1 AS sign, js->'after' AS row FROM ok WHERE op IN ('r', 'c')
  UNION ALL SELECT *, 0, '-U', -1, js->'before' FROM ok WHERE op = 'u'
  UNION ALL SELECT *, 1, '+U', 1, js->'after' FROM ok WHERE op = 'u'
  UNION ALL SELECT *, 0, '-D', -1, js->'before' FROM ok WHERE op = 'd'
)
SELECT topic, partition, "offset", image, kind, sign, tbl AS "table",
       (CASE WHEN tbl IN ('restaurant_service', 'restaurant_address') THEN row->>'restaurant_id' ELSE row->>'id' END)::BIGINT AS pk,
       op, (js->'source'->>'ts_ms')::BIGINT AS commit_ms, (js->>'ts_ms')::BIGINT AS capture_ms
FROM imgs
