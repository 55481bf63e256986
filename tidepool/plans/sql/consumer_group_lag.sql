-- Log end offset minus committed offset per group, topic and partition.
WITH dedup AS (SELECT DISTINCT * FROM offset_commits),
positions AS (
  SELECT group_id, topic, "partition", committed_offset, commit_time, leader_epoch, metadata
  FROM dedup
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition"
                             ORDER BY commit_time DESC, committed_offset DESC) = 1
), ends AS (
  SELECT topic, "partition", max("offset") + 1 AS log_end_offset
  FROM (SELECT topic, "partition", "offset" FROM product_log UNION ALL SELECT topic, "partition", "offset" FROM reading_log)
  GROUP BY ALL
)
SELECT p.group_id, p.topic, p."partition", p.committed_offset, CAST(e.log_end_offset AS BIGINT) AS log_end_offset,
       CAST(e.log_end_offset - p.committed_offset AS BIGINT) AS lag
FROM positions p LEFT JOIN ends e USING (topic, "partition")
