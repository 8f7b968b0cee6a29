-- Records, tombstones and largest capture lag per topic and hour.
WITH rec AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM change_feed),
j AS (SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value))::JSON END AS js FROM rec)
SELECT topic, time_bucket(INTERVAL 1 HOUR, timestamp) AS window_start, count(*) AS records,
       count(CASE WHEN value IS NULL THEN 1 END) AS tombstones,
       max(CASE WHEN js IS NOT NULL AND json_type(js) = 'OBJECT' THEN epoch_ms(timestamp) - (js->'source'->>'ts_ms')::BIGINT END) AS max_lag_ms
FROM j GROUP BY 1, 2
