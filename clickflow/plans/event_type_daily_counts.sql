-- Events and distinct devices per UTC day of time_stamp and event type text.
WITH docs AS (
  SELECT doc FROM event_docs
  WHERE coll = 'summary' AND json_valid(doc) AND json_type(doc) = 'OBJECT'
), e AS (
  SELECT CASE WHEN json_type(doc, '$.time_stamp') IN ('BIGINT', 'UBIGINT') AND CAST(json_extract(doc, '$.time_stamp') AS HUGEINT) BETWEEN 1 AND 9223372036854775807 THEN CAST(json_extract(doc, '$.time_stamp') AS BIGINT) END AS secs, CASE WHEN json_type(doc, '$.collection') = 'VARCHAR' THEN json_extract_string(doc, '$.collection') WHEN json_type(doc, '$.collection') IN ('NULL') THEN NULL ELSE CAST(json_extract(doc, '$.collection') AS VARCHAR) END AS collection, CASE WHEN json_type(doc, '$.device_id') = 'VARCHAR' THEN json_extract_string(doc, '$.device_id') END AS device FROM docs
)
SELECT CAST(to_timestamp(secs) AS DATE) AS day, collection, count(*) AS events, count(DISTINCT device) AS devices
FROM e WHERE secs IS NOT NULL GROUP BY 1, 2
