-- Option choices of successful checkout cart items by option and value label.
WITH msg AS (
  SELECT partition, "offset", timestamp, try(decode(value)) AS t FROM topic_messages
),
kept AS (
  SELECT * FROM msg
  WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
    AND json_type(t, '$.time_stamp') IN ('BIGINT', 'UBIGINT')
    AND CAST(json_extract(t, '$.time_stamp') AS HUGEINT) BETWEEN 1 AND 9223372036854775807
    AND json_type(t, '$.collection') = 'VARCHAR'
    AND json_extract_string(t, '$.collection') = 'checkout_success'
    AND json_type(t, '$.cart_products') = 'ARRAY'
),
items AS (
  SELECT partition, "offset", CAST(json_extract(t, '$.time_stamp') AS BIGINT) AS time_stamp,
         unnest(CAST(json_extract(t, '$.cart_products') AS JSON[])) AS it,
         generate_subscripts(CAST(json_extract(t, '$.cart_products') AS JSON[]), 1) - 1 AS line_no
  FROM kept
),
opts AS (
  SELECT partition, "offset", line_no, unnest(CAST(json_extract(it, '$.option') AS JSON[])) AS o
  FROM items WHERE json_type(it) = 'OBJECT' AND json_type(it, '$.option') = 'ARRAY'
)
SELECT CASE WHEN json_type(o) = 'OBJECT' THEN json_extract_string(o, '$.option_label') END AS option_label,
  CASE WHEN json_type(o) = 'OBJECT' THEN json_extract_string(o, '$.value_label') END AS value_label,
  count(*) AS choices, count(DISTINCT (partition, "offset", line_no)) AS lines
FROM opts GROUP BY 1, 2
