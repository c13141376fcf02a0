-- Every message once, with the UTC day of its broker time.
SELECT DISTINCT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, topic, "partition",
       "offset", "timestamp", timestamp_type, "key", "value"
FROM rating_messages
