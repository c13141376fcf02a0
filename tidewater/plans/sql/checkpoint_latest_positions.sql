-- Resume position of each job per partition: its highest batch's latest commit.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY job_name, topic, "partition"
                               ORDER BY batch_id DESC, committed_at DESC, end_offset DESC) AS rn
  FROM stream_commits)
SELECT job_name, topic, "partition", batch_id, end_offset, committed_at FROM r WHERE rn = 1
