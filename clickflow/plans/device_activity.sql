-- Per device: events, distinct event types, checkouts, first and last positive time_stamp.
WITH docs AS (
  SELECT doc FROM event_docs
  WHERE coll = 'summary' AND json_valid(doc) AND json_type(doc) = 'OBJECT'
), e AS (
  SELECT CASE WHEN json_type(doc, '$.device_id') = 'VARCHAR' THEN json_extract_string(doc, '$.device_id') END AS device_id, CASE WHEN json_type(doc, '$.collection') = 'VARCHAR' THEN json_extract_string(doc, '$.collection') WHEN json_type(doc, '$.collection') IN ('NULL') THEN NULL ELSE CAST(json_extract(doc, '$.collection') AS VARCHAR) END AS collection, CASE WHEN json_type(doc, '$.time_stamp') IN ('BIGINT', 'UBIGINT') AND CAST(json_extract(doc, '$.time_stamp') AS HUGEINT) BETWEEN 1 AND 9223372036854775807 THEN CAST(json_extract(doc, '$.time_stamp') AS BIGINT) END AS secs FROM docs
)
SELECT device_id, count(*) AS events, count(DISTINCT collection) AS event_types,
  count(*) FILTER (WHERE collection = 'checkout_success') AS checkouts,
  to_timestamp(min(secs)) AS first_seen, to_timestamp(max(secs)) AS last_seen
FROM e WHERE device_id IS NOT NULL GROUP BY device_id
