-- Ids written more than once.
SELECT id, count(*) AS writes,
       count(DISTINCT data) + max(CASE WHEN data IS NULL THEN 1 ELSE 0 END) AS distinct_data,
       count(DISTINCT batch_id) AS batches, min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM keyed_writes GROUP BY id HAVING count(*) >= 2
