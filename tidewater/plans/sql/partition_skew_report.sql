-- Spread of messages over partitions, and each partition's busiest UTC hour.
WITH m AS (
  SELECT DISTINCT topic, "partition", "offset",
         date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour
  FROM rating_messages),
h AS (SELECT topic, "partition", hour, count(*) AS n FROM m GROUP BY ALL),
p AS (
  SELECT topic, "partition", sum(n) AS messages,
         arg_min(hour, (-n, hour)) AS busiest_hour, max(n) AS busiest_hour_messages
  FROM h GROUP BY ALL)
SELECT topic, "partition", CAST(messages AS BIGINT) AS messages,
       messages / sum(messages) OVER () AS share,
       messages / avg(messages) OVER (PARTITION BY topic) AS ratio_to_mean,
       busiest_hour AT TIME ZONE 'UTC' AS busiest_hour,
       busiest_hour_messages
FROM p
