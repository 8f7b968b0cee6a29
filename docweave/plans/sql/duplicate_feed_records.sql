-- Records delivered more than once.
SELECT topic, partition, "offset", count(*) AS copies FROM change_feed GROUP BY 1, 2, 3 HAVING count(*) > 1
