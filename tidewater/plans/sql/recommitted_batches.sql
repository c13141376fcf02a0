-- Micro-batches with more than one commit time in some partition.
WITH pp AS (
  SELECT job_name, batch_id, topic, "partition",
         count(DISTINCT committed_at) AS times, count(DISTINCT end_offset) AS ends
  FROM stream_commits GROUP BY ALL),
f AS (SELECT job_name, batch_id, max(times) AS mt, max(ends) AS me FROM pp GROUP BY ALL)
SELECT s.job_name, s.batch_id, count(DISTINCT s.committed_at) AS commits,
       min(s.committed_at) AS first_committed_at, max(s.committed_at) AS last_committed_at,
       any_value(f.me) = 1 AS same_offsets
FROM stream_commits s JOIN f USING (job_name, batch_id)
WHERE f.mt > 1
GROUP BY s.job_name, s.batch_id
