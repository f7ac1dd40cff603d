-- Ids only among stored summary objects or only among topic messages, with their copies.
WITH lines AS (
  SELECT doc, CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' ELSE false END AS is_object
  FROM event_docs WHERE coll = 'summary'
), s AS (
  SELECT _id, count(*) AS copies FROM (SELECT CASE
    WHEN json_type(doc, '$._id') = 'VARCHAR' THEN json_extract_string(doc, '$._id')
    WHEN json_type(doc, '$._id') IS NULL OR json_type(doc, '$._id') = 'NULL' THEN NULL
    WHEN json_type(doc, '$._id') = 'OBJECT' AND json_keys(json_extract(doc, '$._id')) = ['$oid']
         AND json_type(json_extract(doc, '$._id'), '$."$oid"') = 'VARCHAR'
         AND regexp_matches(json_extract_string(json_extract(doc, '$._id'), '$."$oid"'), '^[0-9a-fA-F]{24}$')
      THEN lower(json_extract_string(json_extract(doc, '$._id'), '$."$oid"'))
    ELSE CAST(json_extract(doc, '$._id') AS VARCHAR) END AS _id FROM lines WHERE is_object) WHERE _id IS NOT NULL GROUP BY _id
), m AS (
  SELECT try(decode(value)) AS t FROM topic_messages
), o AS (
  SELECT t FROM m WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
), tp AS (
  SELECT _id, count(*) AS copies FROM (SELECT CASE
    WHEN json_type(t, '$._id') = 'VARCHAR' THEN json_extract_string(t, '$._id')
    WHEN json_type(t, '$._id') IS NULL OR json_type(t, '$._id') = 'NULL' THEN NULL
    WHEN json_type(t, '$._id') = 'OBJECT' AND json_keys(json_extract(t, '$._id')) = ['$oid']
         AND json_type(json_extract(t, '$._id'), '$."$oid"') = 'VARCHAR'
         AND regexp_matches(json_extract_string(json_extract(t, '$._id'), '$."$oid"'), '^[0-9a-fA-F]{24}$')
      THEN lower(json_extract_string(json_extract(t, '$._id'), '$."$oid"'))
    ELSE CAST(json_extract(t, '$._id') AS VARCHAR) END AS _id FROM o) WHERE _id IS NOT NULL GROUP BY _id
)
SELECT COALESCE(s._id, tp._id) AS _id, CASE WHEN tp._id IS NULL THEN 'store_only' ELSE 'topic_only' END AS side,
  COALESCE(s.copies, tp.copies) AS copies
FROM s FULL OUTER JOIN tp ON s._id = tp._id
WHERE s._id IS NULL OR tp._id IS NULL
