-- Offset ranges missing between neighbouring records of each partition.
WITH p AS (SELECT DISTINCT topic, "partition", "offset" FROM rating_messages),
n AS (
  SELECT topic, "partition", "offset",
         lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
  FROM p)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end,
       nxt - "offset" - 1 AS missing
FROM n WHERE nxt > "offset" + 1
