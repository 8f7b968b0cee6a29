-- Each key's last record per topic, without keys whose last record is a tombstone.
WITH rec AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM change_feed),
last AS (SELECT topic, key, arg_max(partition, "offset") AS partition, max("offset") AS "offset",
                arg_max_null(value, "offset") AS value FROM rec GROUP BY topic, key)
SELECT topic, decode(key) AS key, partition, "offset", value FROM last WHERE value IS NOT NULL
