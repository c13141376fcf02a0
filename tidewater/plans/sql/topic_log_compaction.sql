-- Latest message per key and partition, unless that message is a tombstone.
WITH m AS (SELECT DISTINCT * FROM rating_messages WHERE "key" IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition", "key"
                                   ORDER BY "offset" DESC) AS rn FROM m)
SELECT topic, "partition", "offset", "timestamp", timestamp_type, "key", "value"
FROM r WHERE rn = 1 AND "value" IS NOT NULL
