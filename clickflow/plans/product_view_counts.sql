-- Product detail views and distinct viewing devices per product id text.
WITH docs AS (
  SELECT doc FROM event_docs
  WHERE coll = 'summary' AND json_valid(doc) AND json_type(doc) = 'OBJECT'
)
SELECT CASE WHEN json_type(doc, '$.product_id') = 'VARCHAR' THEN json_extract_string(doc, '$.product_id') WHEN json_type(doc, '$.product_id') IN ('NULL') THEN NULL ELSE CAST(json_extract(doc, '$.product_id') AS VARCHAR) END AS product_id, count(*) AS views, count(DISTINCT CASE WHEN json_type(doc, '$.device_id') = 'VARCHAR' THEN json_extract_string(doc, '$.device_id') END) AS devices
FROM docs
WHERE json_type(doc, '$.collection') = 'VARCHAR' AND json_extract_string(doc, '$.collection') = 'product_page_view'
GROUP BY 1
