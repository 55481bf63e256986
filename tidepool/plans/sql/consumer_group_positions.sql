-- Latest commit per group, topic and partition (ties to the highest offset).
WITH dedup AS (SELECT DISTINCT * FROM offset_commits),
positions AS (
  SELECT group_id, topic, "partition", committed_offset, commit_time, leader_epoch, metadata
  FROM dedup
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition"
                             ORDER BY commit_time DESC, committed_offset DESC) = 1
)
SELECT * FROM positions
