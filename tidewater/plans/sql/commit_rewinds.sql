-- Batches whose end offset is below the previous batch's in the same job and partition.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY job_name, topic, "partition", batch_id
                               ORDER BY committed_at DESC, end_offset DESC) AS rn
  FROM stream_commits),
b AS (
  SELECT job_name, topic, "partition", batch_id, end_offset, committed_at,
         lag(end_offset) OVER (PARTITION BY job_name, topic, "partition" ORDER BY batch_id)
           AS previous_end_offset
  FROM r WHERE rn = 1)
SELECT job_name, topic, "partition", batch_id, end_offset, previous_end_offset, committed_at
FROM b WHERE end_offset < previous_end_offset
