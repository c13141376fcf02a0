-- Micro-batch of each message when batches take at most 500 records per partition.
WITH p AS (SELECT DISTINCT topic, "partition", "offset" FROM rating_messages)
SELECT topic, "partition", "offset",
       CAST((row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1) // 500
            AS BIGINT) AS batch_no
FROM p
