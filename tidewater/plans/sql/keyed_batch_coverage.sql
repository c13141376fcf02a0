-- Per batch of the keyed-table job: messages consumed against ids and rows written.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY job_name, topic, "partition", batch_id
                               ORDER BY committed_at DESC, end_offset DESC) AS rn
  FROM stream_commits WHERE job_name = 'topic_to_keyed_table'),
g AS (
  SELECT batch_id, topic, "partition", end_offset AS hi,
         lag(end_offset) OVER (PARTITION BY topic, "partition" ORDER BY batch_id) AS lo
  FROM r WHERE rn = 1),
m AS (SELECT DISTINCT topic, "partition", "offset" FROM rating_messages),
c AS (
  SELECT g.batch_id,
         CAST(sum((SELECT count(*) FROM m WHERE m.topic = g.topic AND m."partition" = g."partition"
                   AND m."offset" < g.hi AND (g.lo IS NULL OR m."offset" >= g.lo))) AS BIGINT)
           AS consumed
  FROM g GROUP BY g.batch_id),
w AS (SELECT batch_id, count(DISTINCT id) AS written_ids, count(*) AS written_rows
      FROM keyed_writes GROUP BY batch_id)
SELECT c.batch_id, c.consumed, coalesce(w.written_ids, 0) AS written_ids,
       coalesce(w.written_rows, 0) AS written_rows,
       coalesce(w.written_ids, 0) - c.consumed AS difference
FROM c LEFT JOIN w USING (batch_id)
