-- Lines of summary that are not JSON objects (path '') or lack a required field.
WITH lines AS (
  SELECT doc, CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' ELSE false END AS is_object
  FROM event_docs WHERE coll = 'summary'
)
SELECT DISTINCT NULL::VARCHAR AS doc_id, '' AS path FROM lines WHERE NOT is_object
UNION
SELECT DISTINCT * FROM (
  SELECT CASE
    WHEN json_type(doc, '$._id') = 'VARCHAR' THEN json_extract_string(doc, '$._id')
    WHEN json_type(doc, '$._id') IS NULL OR json_type(doc, '$._id') = 'NULL' THEN NULL
    WHEN json_type(doc, '$._id') = 'OBJECT' AND json_keys(json_extract(doc, '$._id')) = ['$oid']
         AND json_type(json_extract(doc, '$._id'), '$."$oid"') = 'VARCHAR'
         AND regexp_matches(json_extract_string(json_extract(doc, '$._id'), '$."$oid"'), '^[0-9a-fA-F]{24}$')
      THEN lower(json_extract_string(json_extract(doc, '$._id'), '$."$oid"'))
    ELSE CAST(json_extract(doc, '$._id') AS VARCHAR) END AS doc_id, unnest([CASE WHEN json_type(doc, '$._id') IS NULL THEN '_id' END, CASE WHEN json_type(doc, '$.time_stamp') IS NULL THEN 'time_stamp' END, CASE WHEN json_type(doc, '$.current_url') IS NULL THEN 'current_url' END, CASE WHEN json_type(doc, '$.collection') IS NULL THEN 'collection' END]) AS path
  FROM lines WHERE is_object
) WHERE path IS NOT NULL
