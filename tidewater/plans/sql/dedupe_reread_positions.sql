-- One row per topic position; copies are equal in every column.
SELECT DISTINCT topic, "partition", "offset", "timestamp", timestamp_type, "key", "value"
FROM rating_messages
