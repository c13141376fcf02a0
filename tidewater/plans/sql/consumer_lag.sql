-- Distance from each job's committed position to the end of each partition.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY job_name, topic, "partition"
                               ORDER BY batch_id DESC, committed_at DESC, end_offset DESC) AS rn
  FROM stream_commits),
c AS (SELECT job_name, topic, "partition", end_offset AS committed FROM r WHERE rn = 1),
m AS (SELECT DISTINCT topic, "partition", "offset" FROM rating_messages),
e AS (SELECT topic, "partition", max("offset") + 1 AS log_end FROM m GROUP BY ALL)
SELECT c.job_name, c.topic, c."partition", c.committed,
       CAST(coalesce(e.log_end, 0) AS BIGINT) AS log_end,
       CAST(greatest(coalesce(e.log_end, 0) - c.committed, 0) AS BIGINT) AS lag_offsets,
       (SELECT count(*) FROM m WHERE m.topic = c.topic AND m."partition" = c."partition"
          AND m."offset" >= c.committed) AS lag_messages
FROM c LEFT JOIN e ON e.topic = c.topic AND e."partition" = c."partition"
