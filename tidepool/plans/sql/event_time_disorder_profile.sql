-- Per topic: how far messages run behind earlier offsets of their partition (nearest-rank percentiles).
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
), ranked AS (
  SELECT topic, behind_ms, row_number() OVER (PARTITION BY topic ORDER BY behind_ms) AS rn,
         count(*) OVER (PARTITION BY topic) AS n
  FROM behind
)
SELECT topic, CAST(max(n) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE behind_ms > 0) AS BIGINT) AS disordered,
       CAST(min(behind_ms) FILTER (WHERE rn * 100 >= n * 50) AS BIGINT) AS p50_behind_ms,
       CAST(min(behind_ms) FILTER (WHERE rn * 100 >= n * 99) AS BIGINT) AS p99_behind_ms,
       CAST(max(behind_ms) AS BIGINT) AS max_behind_ms
FROM ranked GROUP BY topic
