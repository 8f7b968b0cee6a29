-- Records behind the newest earlier record of their partition.
WITH rec AS (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", timestamp FROM change_feed),
w AS (SELECT *, max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM rec)
SELECT topic, partition, "offset", timestamp, (epoch_ms(newest) - epoch_ms(timestamp))::BIGINT AS lag_ms
FROM w WHERE timestamp < newest
