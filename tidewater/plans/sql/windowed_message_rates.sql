-- Messages, tombstones and payload bytes per partition and UTC minute.
WITH m AS (
  SELECT DISTINCT topic, "partition", "offset",
         date_trunc('minute', "timestamp" AT TIME ZONE 'UTC') AS w, octet_length("value") AS len
  FROM rating_messages)
SELECT topic, "partition", w AT TIME ZONE 'UTC' AS window_start, count(*) AS messages,
       count(*) FILTER (WHERE len IS NULL) AS tombstones,
       CAST(coalesce(sum(len), 0) AS BIGINT) AS value_bytes
FROM m GROUP BY topic, "partition", w
