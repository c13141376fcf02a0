-- The keyed table after micro-batch 9.
WITH d AS (SELECT DISTINCT batch_id, id, data, written_at FROM keyed_writes WHERE batch_id <= 9),
r AS (SELECT *, row_number() OVER (PARTITION BY id
                 ORDER BY batch_id DESC, written_at DESC, data DESC NULLS LAST) AS rn FROM d)
SELECT id, data, batch_id, written_at FROM r WHERE rn = 1
