-- Lines of summary objects per top-level field and JSON type.
WITH lines AS (
  SELECT doc, CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' ELSE false END AS is_object
  FROM event_docs WHERE coll = 'summary'
), f AS (
  SELECT e.key AS field, e.type AS t, e.value AS v
  FROM lines, json_each(lines.doc) AS e WHERE lines.is_object
)
SELECT field, CASE
    WHEN t = 'OBJECT' AND json_keys(v) = ['$oid'] THEN 'objectId'
    WHEN t = 'OBJECT' THEN 'object'
    WHEN t = 'ARRAY' THEN 'array'
    WHEN t = 'VARCHAR' THEN 'string'
    WHEN t = 'BOOLEAN' THEN 'boolean'
    WHEN t = 'NULL' THEN 'null'
    WHEN regexp_matches(CAST(v AS VARCHAR), '^-?[0-9]+$') THEN 'integer'
    ELSE 'number' END AS type,
  count(*) AS documents
FROM f GROUP BY 1, 2
