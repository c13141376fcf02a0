-- The keyed table after loading the write log into an absent table.
WITH d AS (SELECT DISTINCT batch_id, id, data, written_at FROM keyed_writes),
r AS (SELECT *, row_number() OVER (PARTITION BY id
                 ORDER BY batch_id DESC, written_at DESC, data DESC NULLS LAST) AS rn FROM d)
SELECT id, data FROM r WHERE rn = 1
