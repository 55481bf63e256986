-- Messages and payload bytes per topic and UTC minute.
WITH all_msgs AS (
  SELECT * FROM product_log UNION ALL SELECT * FROM reading_log UNION ALL SELECT * FROM cdc_log
), msgs AS (
  SELECT topic, "partition", "offset", any_value("timestamp") AS "timestamp", any_value(key) AS key, any_value(value) AS value
  FROM all_msgs GROUP BY ALL
)
SELECT topic, to_timestamp((epoch_ms("timestamp") // 60000) * 60) AS minute_start,
       CAST(count(*) AS BIGINT) AS messages,
       CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS value_bytes,
       CAST(max(coalesce(octet_length(value), 0)) AS BIGINT) AS max_value_bytes
FROM msgs GROUP BY ALL
