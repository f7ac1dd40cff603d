-- Option lists of summary objects and of their cart items that break the option rules.
WITH lines AS (
  SELECT doc, CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' ELSE false END AS is_object
  FROM event_docs WHERE coll = 'summary'
), objs AS (
  SELECT doc, CASE
    WHEN json_type(doc, '$._id') = 'VARCHAR' THEN json_extract_string(doc, '$._id')
    WHEN json_type(doc, '$._id') IS NULL OR json_type(doc, '$._id') = 'NULL' THEN NULL
    WHEN json_type(doc, '$._id') = 'OBJECT' AND json_keys(json_extract(doc, '$._id')) = ['$oid']
         AND json_type(json_extract(doc, '$._id'), '$."$oid"') = 'VARCHAR'
         AND regexp_matches(json_extract_string(json_extract(doc, '$._id'), '$."$oid"'), '^[0-9a-fA-F]{24}$')
      THEN lower(json_extract_string(json_extract(doc, '$._id'), '$."$oid"'))
    ELSE CAST(json_extract(doc, '$._id') AS VARCHAR) END AS doc_id FROM lines WHERE is_object
), items AS (
  SELECT doc_id, unnest(CAST(json_extract(doc, '$.cart_products') AS JSON[])) AS it,
         generate_subscripts(CAST(json_extract(doc, '$.cart_products') AS JSON[]), 1) - 1 AS i
  FROM objs WHERE json_type(doc, '$.cart_products') = 'ARRAY'
), lists AS (
  SELECT doc_id, 'option' AS prefix, json_extract(doc, '$.option') AS opt FROM objs
  WHERE json_type(doc, '$.option') IS NOT NULL
  UNION ALL
  SELECT doc_id, 'cart_products[' || i || '].option' AS prefix, json_extract(it, '$.option') AS opt FROM items
  WHERE json_type(it) = 'OBJECT' AND json_type(it, '$.option') IS NOT NULL
), elements AS (
  SELECT doc_id, prefix, unnest(CAST(opt AS JSON[])) AS o, generate_subscripts(CAST(opt AS JSON[]), 1) - 1 AS j
  FROM lists WHERE json_type(opt) = 'ARRAY'
), paths AS (
  SELECT doc_id, prefix AS path FROM lists WHERE json_type(opt) NOT IN ('ARRAY', 'NULL')
  UNION ALL
  SELECT doc_id, unnest([
    CASE WHEN json_type(o) IS DISTINCT FROM 'OBJECT' THEN prefix || '[' || j || ']' END,
    CASE WHEN json_type(o) = 'OBJECT' AND json_type(o, '$.option_label') IS NOT NULL AND json_type(o, '$.option_label') NOT IN ('VARCHAR', 'NULL') THEN prefix || '[' || j || ']' || '.option_label' END,
    CASE WHEN json_type(o) = 'OBJECT' AND json_type(o, '$.value_label') IS NOT NULL AND json_type(o, '$.value_label') NOT IN ('VARCHAR', 'NULL') THEN prefix || '[' || j || ']' || '.value_label' END,
    CASE WHEN json_type(o) = 'OBJECT' AND json_type(o, '$.option_id') IS NOT NULL AND NOT COALESCE((json_type(o, '$.option_id') IN ('BIGINT', 'UBIGINT') AND CAST(json_extract(o, '$.option_id') AS HUGEINT) BETWEEN -2147483648 AND 2147483647) OR json_type(o, '$.option_id') IN ('VARCHAR', 'NULL'), false) THEN prefix || '[' || j || ']' || '.option_id' END,
    CASE WHEN json_type(o) = 'OBJECT' AND json_type(o, '$.value_id') IS NOT NULL AND NOT COALESCE((json_type(o, '$.value_id') IN ('BIGINT', 'UBIGINT') AND CAST(json_extract(o, '$.value_id') AS HUGEINT) BETWEEN -2147483648 AND 2147483647) OR json_type(o, '$.value_id') IN ('VARCHAR', 'NULL'), false) THEN prefix || '[' || j || ']' || '.value_id' END
  ]) AS path FROM elements
)
SELECT DISTINCT doc_id, path FROM paths WHERE path IS NOT NULL
