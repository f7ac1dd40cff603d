-- Referrer-to-page moves (URLs cut before '?' or '#') and distinct devices.
WITH docs AS (
  SELECT doc FROM event_docs
  WHERE coll = 'summary' AND json_valid(doc) AND json_type(doc) = 'OBJECT'
), moves AS (
  SELECT regexp_extract(json_extract_string(doc, '$.referrer_url'), '^[^?#]*', 0) AS from_page,
         regexp_extract(json_extract_string(doc, '$.current_url'), '^[^?#]*', 0) AS to_page,
         CASE WHEN json_type(doc, '$.device_id') = 'VARCHAR' THEN json_extract_string(doc, '$.device_id') END AS device
  FROM docs
  WHERE json_type(doc, '$.referrer_url') = 'VARCHAR' AND json_type(doc, '$.current_url') = 'VARCHAR'
    AND json_extract_string(doc, '$.referrer_url') <> '' AND json_extract_string(doc, '$.current_url') <> ''
)
SELECT from_page, to_page, count(*) AS moves, count(DISTINCT device) AS devices FROM moves GROUP BY 1, 2
