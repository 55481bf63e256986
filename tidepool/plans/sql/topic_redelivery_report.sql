-- Archived rows against distinct offsets per topic partition.
WITH all_msgs AS (
  SELECT * FROM product_log UNION ALL SELECT * FROM reading_log UNION ALL SELECT * FROM cdc_log
), msgs AS (
  SELECT topic, "partition", "offset", any_value("timestamp") AS "timestamp", any_value(key) AS key, any_value(value) AS value
  FROM all_msgs GROUP BY ALL
)
SELECT topic, "partition", CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT "offset") AS BIGINT) AS messages,
       CAST(count(*) - count(DISTINCT "offset") AS BIGINT) AS redelivered
FROM all_msgs GROUP BY ALL
