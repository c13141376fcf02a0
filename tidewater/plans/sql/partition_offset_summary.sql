-- Per partition: count, offset and time ranges, tombstones and payload bytes.
WITH m AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", octet_length("value") AS len
  FROM rating_messages)
SELECT topic, "partition", count(*) AS messages,
       min("offset") AS first_offset, max("offset") AS last_offset,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       count(*) FILTER (WHERE len IS NULL) AS tombstones,
       CAST(coalesce(sum(len), 0) AS BIGINT) AS value_bytes,
       CAST(coalesce(max(len), 0) AS BIGINT) AS max_value_bytes
FROM m GROUP BY topic, "partition"
