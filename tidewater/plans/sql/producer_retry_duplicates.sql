-- Messages repeating an earlier message's key and value within 60 seconds.
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", "key", "value"
           FROM rating_messages WHERE "value" IS NOT NULL)
SELECT a.topic, a."partition", a."offset", min(b."offset") AS original_offset
FROM m a JOIN m b
  ON a.topic = b.topic AND a."partition" = b."partition" AND b."offset" < a."offset"
 AND a."value" = b."value" AND a."key" IS NOT DISTINCT FROM b."key"
 AND abs(epoch_us(a."timestamp") - epoch_us(b."timestamp")) <= 60000000
GROUP BY a.topic, a."partition", a."offset"
