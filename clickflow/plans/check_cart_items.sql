-- Cart items of summary objects that are not objects with four typed, non-null fields.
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
), paths AS (
  SELECT doc_id, 'cart_products' AS path FROM objs
  WHERE json_type(doc, '$.cart_products') IS NOT NULL AND json_type(doc, '$.cart_products') NOT IN ('ARRAY', 'NULL')
  UNION ALL
  SELECT doc_id, unnest([
    CASE WHEN json_type(it) IS DISTINCT FROM 'OBJECT' THEN 'cart_products[' || i || ']' END,
    CASE WHEN json_type(it) = 'OBJECT' AND NOT COALESCE((json_type(it, '$.product_id') IN ('BIGINT', 'UBIGINT') AND CAST(json_extract(it, '$.product_id') AS HUGEINT) BETWEEN -2147483648 AND 2147483647) OR json_type(it, '$.product_id') = 'VARCHAR', false) THEN 'cart_products[' || i || ']' || '.product_id' END,
    CASE WHEN json_type(it) = 'OBJECT' AND NOT COALESCE((json_type(it, '$.amount') IN ('BIGINT', 'UBIGINT') AND CAST(json_extract(it, '$.amount') AS HUGEINT) BETWEEN -2147483648 AND 2147483647), false) THEN 'cart_products[' || i || ']' || '.amount' END,
    CASE WHEN json_type(it) = 'OBJECT' AND NOT COALESCE(json_type(it, '$.price') = 'VARCHAR', false) THEN 'cart_products[' || i || ']' || '.price' END,
    CASE WHEN json_type(it) = 'OBJECT' AND NOT COALESCE(json_type(it, '$.currency') = 'VARCHAR', false) THEN 'cart_products[' || i || ']' || '.currency' END
  ]) AS path FROM items
)
SELECT DISTINCT doc_id, path FROM paths WHERE path IS NOT NULL
