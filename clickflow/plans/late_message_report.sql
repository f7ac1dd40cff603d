-- Per UTC event day: messages, late ones (over 86400 s), early ones and the largest delay.
WITH timed AS (
  SELECT timestamp, CAST(json_extract(t, '$.time_stamp') AS BIGINT) AS ts FROM (
    SELECT timestamp, try(decode(value)) AS t FROM topic_messages)
  WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
    AND json_type(t, '$.time_stamp') IN ('BIGINT', 'UBIGINT')
    AND CAST(json_extract(t, '$.time_stamp') AS HUGEINT) BETWEEN 1 AND 9223372036854775807
), d AS (
  SELECT CAST(to_timestamp(ts) AS DATE) AS day, epoch_us(timestamp) / 1e6 - ts AS delay FROM timed
)
SELECT day, count(*) AS messages, count(*) FILTER (WHERE delay > 86400) AS late,
  count(*) FILTER (WHERE delay < 0) AS negative, max(delay) AS max_delay
FROM d GROUP BY day
