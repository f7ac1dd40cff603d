-- Checkout cart lines per shop, currency text and price pattern (digits as '9').
WITH docs AS (
  SELECT doc FROM event_docs
  WHERE coll = 'summary' AND json_valid(doc) AND json_type(doc) = 'OBJECT'
), kept AS (
  SELECT doc FROM docs
  WHERE json_type(doc, '$.collection') = 'VARCHAR' AND json_extract_string(doc, '$.collection') = 'checkout_success'
    AND (CASE WHEN json_type(doc, '$.time_stamp') IN ('BIGINT', 'UBIGINT') AND CAST(json_extract(doc, '$.time_stamp') AS HUGEINT) BETWEEN 1 AND 9223372036854775807 THEN CAST(json_extract(doc, '$.time_stamp') AS BIGINT) END) IS NOT NULL AND json_type(doc, '$.cart_products') = 'ARRAY'
), items AS (
  SELECT CASE WHEN json_type(doc, '$.store_id') = 'VARCHAR' THEN json_extract_string(doc, '$.store_id') WHEN json_type(doc, '$.store_id') IN ('NULL') THEN NULL ELSE CAST(json_extract(doc, '$.store_id') AS VARCHAR) END AS store_id, unnest(CAST(json_extract(doc, '$.cart_products') AS JSON[])) AS it FROM kept
)
SELECT store_id, CASE WHEN json_type(it, '$.currency') = 'VARCHAR' THEN json_extract_string(it, '$.currency') WHEN json_type(it, '$.currency') IN ('NULL') THEN NULL ELSE CAST(json_extract(it, '$.currency') AS VARCHAR) END AS currency,
  CASE WHEN json_type(it, '$.price') = 'VARCHAR' THEN regexp_replace(json_extract_string(it, '$.price'), '[0-9]', '9', 'g') END AS pattern,
  count(*) AS lines
FROM items WHERE json_type(it) = 'OBJECT' GROUP BY 1, 2, 3
