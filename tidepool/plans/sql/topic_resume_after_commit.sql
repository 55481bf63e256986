-- Messages of the group's topic from its committed positions on (earliest where none).
WITH dedup AS (SELECT DISTINCT * FROM offset_commits),
positions AS (
  SELECT group_id, topic, "partition", committed_offset, commit_time, leader_epoch, metadata
  FROM dedup
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition"
                             ORDER BY commit_time DESC, committed_offset DESC) = 1
), g AS (SELECT * FROM positions WHERE group_id = 'product-smoother'),
all_msgs AS (SELECT * FROM product_log UNION ALL SELECT * FROM reading_log),
msgs AS (
  SELECT topic, "partition", "offset", any_value("timestamp") AS "timestamp", any_value(key) AS key, any_value(value) AS value
  FROM all_msgs WHERE topic IN (SELECT topic FROM g) GROUP BY ALL
)
SELECT m.topic, m."partition", m."offset", m."timestamp", m.key, m.value
FROM msgs m LEFT JOIN g USING (topic, "partition")
WHERE g.committed_offset IS NULL OR m."offset" >= g.committed_offset
