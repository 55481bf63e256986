-- Messages a watermark with each candidate bound would treat as late, per topic.
WITH all_msgs AS (
  SELECT * FROM product_log UNION ALL SELECT * FROM reading_log UNION ALL SELECT * FROM cdc_log
), msgs AS (
  SELECT topic, "partition", "offset", any_value("timestamp") AS "timestamp", any_value(key) AS key, any_value(value) AS value
  FROM all_msgs GROUP BY ALL
), behind AS (
  SELECT topic, greatest(coalesce(max(epoch_ms("timestamp")) OVER (
           PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - epoch_ms("timestamp"), 0), 0) AS behind_ms
  FROM msgs
), bounds AS (SELECT unnest([0, 250, 1000, 10000, 60000]) AS bound_ms)
SELECT topic, CAST(bound_ms AS BIGINT) AS bound_ms,
       CAST(count(*) FILTER (WHERE behind_ms > bound_ms) AS BIGINT) AS late,
       CAST(count(*) AS BIGINT) AS messages
FROM behind, bounds GROUP BY ALL
