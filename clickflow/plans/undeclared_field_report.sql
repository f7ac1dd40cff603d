-- Top-level keys of summary objects that are not declared, with their UTC day span.
WITH lines AS (
  SELECT doc, CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' ELSE false END AS is_object
  FROM event_docs WHERE coll = 'summary'
), k AS (
  SELECT e.key AS field, CASE WHEN json_type(lines.doc, '$.time_stamp') IN ('BIGINT', 'UBIGINT') AND CAST(json_extract(lines.doc, '$.time_stamp') AS HUGEINT) BETWEEN 1 AND 9223372036854775807 THEN CAST(json_extract(lines.doc, '$.time_stamp') AS BIGINT) END AS secs
  FROM lines, json_each(lines.doc) AS e WHERE lines.is_object
)
SELECT field, count(*) AS documents, CAST(to_timestamp(min(secs)) AS DATE) AS first_day,
  CAST(to_timestamp(max(secs)) AS DATE) AS last_day
FROM k WHERE field NOT IN ('_id', 'time_stamp', 'ip', 'user_agent', 'resolution', 'user_id_db', 'device_id', 'api_version', 'store_id', 'local_time', 'show_recommendation', 'current_url', 'referrer_url', 'email_address', 'recommendation', 'utm_source', 'utm_medium', 'collection', 'product_id', 'option', 'cart_products') GROUP BY field
