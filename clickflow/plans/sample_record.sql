-- The summary object line with the smallest _id text, then the smallest doc text.
WITH lines AS (
  SELECT doc, CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' ELSE false END AS is_object
  FROM event_docs WHERE coll = 'summary'
), ids AS (
  SELECT CASE
    WHEN json_type(doc, '$._id') = 'VARCHAR' THEN json_extract_string(doc, '$._id')
    WHEN json_type(doc, '$._id') IS NULL OR json_type(doc, '$._id') = 'NULL' THEN NULL
    WHEN json_type(doc, '$._id') = 'OBJECT' AND json_keys(json_extract(doc, '$._id')) = ['$oid']
         AND json_type(json_extract(doc, '$._id'), '$."$oid"') = 'VARCHAR'
         AND regexp_matches(json_extract_string(json_extract(doc, '$._id'), '$."$oid"'), '^[0-9a-fA-F]{24}$')
      THEN lower(json_extract_string(json_extract(doc, '$._id'), '$."$oid"'))
    ELSE CAST(json_extract(doc, '$._id') AS VARCHAR) END AS _id, doc FROM lines WHERE is_object
)
SELECT _id, doc FROM ids WHERE _id IS NOT NULL ORDER BY _id, doc LIMIT 1
