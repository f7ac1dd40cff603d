-- Declared top-level fields of summary objects whose JSON type is not allowed.
WITH lines AS (
  SELECT doc, CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' ELSE false END AS is_object
  FROM event_docs WHERE coll = 'summary'
)
SELECT DISTINCT * FROM (
  SELECT CASE
    WHEN json_type(doc, '$._id') = 'VARCHAR' THEN json_extract_string(doc, '$._id')
    WHEN json_type(doc, '$._id') IS NULL OR json_type(doc, '$._id') = 'NULL' THEN NULL
    WHEN json_type(doc, '$._id') = 'OBJECT' AND json_keys(json_extract(doc, '$._id')) = ['$oid']
         AND json_type(json_extract(doc, '$._id'), '$."$oid"') = 'VARCHAR'
         AND regexp_matches(json_extract_string(json_extract(doc, '$._id'), '$."$oid"'), '^[0-9a-fA-F]{24}$')
      THEN lower(json_extract_string(json_extract(doc, '$._id'), '$."$oid"'))
    ELSE CAST(json_extract(doc, '$._id') AS VARCHAR) END AS doc_id,
    unnest([
      CASE WHEN json_type(doc, '$._id') IS NOT NULL AND NOT COALESCE((json_type(doc, '$._id') = 'VARCHAR' OR (json_type(doc, '$._id') = 'OBJECT' AND json_keys(json_extract(doc, '$._id')) = ['$oid'] AND json_type(json_extract(doc, '$._id'), '$."$oid"') = 'VARCHAR' AND regexp_matches(json_extract_string(json_extract(doc, '$._id'), '$."$oid"'), '^[0-9a-fA-F]{24}$'))), false) THEN '_id' END,
      CASE WHEN json_type(doc, '$.time_stamp') IS NOT NULL AND NOT COALESCE((json_type(doc, '$.time_stamp') IN ('BIGINT', 'UBIGINT') AND CAST(json_extract(doc, '$.time_stamp') AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807), false) THEN 'time_stamp' END,
      CASE WHEN json_type(doc, '$.current_url') IS NOT NULL AND NOT COALESCE(json_type(doc, '$.current_url') IN ('VARCHAR'), false) THEN 'current_url' END,
      CASE WHEN json_type(doc, '$.collection') IS NOT NULL AND NOT COALESCE(json_type(doc, '$.collection') IN ('VARCHAR'), false) THEN 'collection' END,
      CASE WHEN json_type(doc, '$.recommendation') IS NOT NULL AND NOT COALESCE(json_type(doc, '$.recommendation') IN ('BOOLEAN', 'NULL'), false) THEN 'recommendation' END,
      CASE WHEN json_type(doc, '$.show_recommendation') IS NOT NULL AND NOT COALESCE(json_type(doc, '$.show_recommendation') IN ('VARCHAR', 'BOOLEAN', 'NULL'), false) THEN 'show_recommendation' END,
      CASE WHEN json_type(doc, '$.utm_source') IS NOT NULL AND NOT COALESCE(json_type(doc, '$.utm_source') IN ('BOOLEAN', 'VARCHAR', 'NULL'), false) THEN 'utm_source' END,
      CASE WHEN json_type(doc, '$.utm_medium') IS NOT NULL AND NOT COALESCE(json_type(doc, '$.utm_medium') IN ('BOOLEAN', 'VARCHAR', 'NULL'), false) THEN 'utm_medium' END,
      CASE WHEN json_type(doc, '$.ip') IS NOT NULL AND NOT COALESCE(json_type(doc, '$.ip') IN ('VARCHAR', 'NULL'), false) THEN 'ip' END,
      CASE WHEN json_type(doc, '$.user_agent') IS NOT NULL AND NOT COALESCE(json_type(doc, '$.user_agent') IN ('VARCHAR', 'NULL'), false) THEN 'user_agent' END,
      CASE WHEN json_type(doc, '$.resolution') IS NOT NULL AND NOT COALESCE(json_type(doc, '$.resolution') IN ('VARCHAR', 'NULL'), false) THEN 'resolution' END,
      CASE WHEN json_type(doc, '$.user_id_db') IS NOT NULL AND NOT COALESCE(json_type(doc, '$.user_id_db') IN ('VARCHAR', 'NULL'), false) THEN 'user_id_db' END,
      CASE WHEN json_type(doc, '$.device_id') IS NOT NULL AND NOT COALESCE(json_type(doc, '$.device_id') IN ('VARCHAR', 'NULL'), false) THEN 'device_id' END,
      CASE WHEN json_type(doc, '$.api_version') IS NOT NULL AND NOT COALESCE(json_type(doc, '$.api_version') IN ('VARCHAR', 'NULL'), false) THEN 'api_version' END,
      CASE WHEN json_type(doc, '$.store_id') IS NOT NULL AND NOT COALESCE(json_type(doc, '$.store_id') IN ('VARCHAR', 'NULL'), false) THEN 'store_id' END,
      CASE WHEN json_type(doc, '$.local_time') IS NOT NULL AND NOT COALESCE(json_type(doc, '$.local_time') IN ('VARCHAR', 'NULL'), false) THEN 'local_time' END,
      CASE WHEN json_type(doc, '$.referrer_url') IS NOT NULL AND NOT COALESCE(json_type(doc, '$.referrer_url') IN ('VARCHAR', 'NULL'), false) THEN 'referrer_url' END,
      CASE WHEN json_type(doc, '$.email_address') IS NOT NULL AND NOT COALESCE(json_type(doc, '$.email_address') IN ('VARCHAR', 'NULL'), false) THEN 'email_address' END,
      CASE WHEN json_type(doc, '$.product_id') IS NOT NULL AND NOT COALESCE(json_type(doc, '$.product_id') IN ('VARCHAR', 'NULL'), false) THEN 'product_id' END
    ]) AS path
  FROM lines WHERE is_object
) WHERE path IS NOT NULL
