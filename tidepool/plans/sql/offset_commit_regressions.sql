-- Commits that moved a group's position backwards.
WITH dedup AS (SELECT DISTINCT * FROM offset_commits), ordered AS (
  SELECT group_id, topic, "partition", commit_time, committed_offset,
         lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition" ORDER BY commit_time, committed_offset) AS previous_offset
  FROM dedup
)
SELECT group_id, topic, "partition", commit_time, previous_offset, committed_offset
FROM ordered WHERE committed_offset < previous_offset
