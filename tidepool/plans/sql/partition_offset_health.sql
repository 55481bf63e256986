-- Offset range, gaps, time range and null values per topic partition.
WITH all_msgs AS (
  SELECT * FROM product_log UNION ALL SELECT * FROM reading_log UNION ALL SELECT * FROM cdc_log
), msgs AS (
  SELECT topic, "partition", "offset", any_value("timestamp") AS "timestamp", any_value(key) AS key, any_value(value) AS value
  FROM all_msgs GROUP BY ALL
)
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       CAST(count(*) AS BIGINT) AS messages,
       CAST(max("offset") - min("offset") + 1 - count(*) AS BIGINT) AS missing_offsets,
       min("timestamp") AS min_ts, max("timestamp") AS max_ts,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_values
FROM msgs GROUP BY ALL
