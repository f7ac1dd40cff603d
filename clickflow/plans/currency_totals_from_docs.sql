-- Currency totals of the stored summary documents, each read as a message: per product (a NULL id as 0), the exact sum of
-- amount times the stripped price for each of the 13 currency tokens, half-up to cents.
WITH msg AS (
  SELECT NULL AS partition, NULL AS "offset", NULL AS timestamp, doc AS t FROM event_docs WHERE coll = 'summary'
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
typed AS (
  SELECT partition, "offset", time_stamp, line_no,
    CASE WHEN json_type(it) = 'OBJECT' THEN CASE WHEN json_type(it, '$.product_id') IN ('BIGINT', 'UBIGINT')
          AND CAST(json_extract(it, '$.product_id') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(json_extract(it, '$.product_id') AS BIGINT) END END AS product_id,
    CASE WHEN json_type(it) = 'OBJECT' THEN CASE WHEN json_type(it, '$.amount') IN ('BIGINT', 'UBIGINT')
          AND CAST(json_extract(it, '$.amount') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(json_extract(it, '$.amount') AS BIGINT) END END AS amount,
    CASE WHEN json_type(it) = 'OBJECT' THEN json_extract_string(it, '$.price') END AS price_text,
    CASE WHEN json_type(it) = 'OBJECT' THEN json_extract_string(it, '$.currency') END AS currency
  FROM items
),
lines AS (
  SELECT partition, "offset", time_stamp, line_no, product_id, amount, TRY_CAST(regexp_replace(price_text, '[^0-9.]', '', 'g') AS DECIMAL(24,6)) AS price, currency,
         CAST(amount * TRY_CAST(regexp_replace(price_text, '[^0-9.]', '', 'g') AS DECIMAL(24,6)) AS DECIMAL(38,6)) AS line_total
  FROM typed
)
SELECT CAST(COALESCE(product_id, 0) AS BIGINT) AS product_id,
  CAST(COALESCE(SUM(CASE WHEN currency = 'MXN $' THEN line_total END), 0) AS DECIMAL(18,2)) AS total_MXN_USD,
  CAST(COALESCE(SUM(CASE WHEN currency = 'Ft' THEN line_total END), 0) AS DECIMAL(18,2)) AS total_Ft,
  CAST(COALESCE(SUM(CASE WHEN currency = 'zł' THEN line_total END), 0) AS DECIMAL(18,2)) AS total_PLN,
  CAST(COALESCE(SUM(CASE WHEN currency = 'CLP' THEN line_total END), 0) AS DECIMAL(18,2)) AS total_CLP,
  CAST(COALESCE(SUM(CASE WHEN currency = 'SGD $' THEN line_total END), 0) AS DECIMAL(18,2)) AS total_SGD_USD,
  CAST(COALESCE(SUM(CASE WHEN currency = 'AU $' THEN line_total END), 0) AS DECIMAL(18,2)) AS total_AU_USD,
  CAST(COALESCE(SUM(CASE WHEN currency = 'HKD $' THEN line_total END), 0) AS DECIMAL(18,2)) AS total_HKD_USD,
  CAST(COALESCE(SUM(CASE WHEN currency = 'NZD $' THEN line_total END), 0) AS DECIMAL(18,2)) AS total_NZD_USD,
  CAST(COALESCE(SUM(CASE WHEN currency = '$' THEN line_total END), 0) AS DECIMAL(18,2)) AS total_USD,
  CAST(COALESCE(SUM(CASE WHEN currency = '£' THEN line_total END), 0) AS DECIMAL(18,2)) AS total_GBP,
  CAST(COALESCE(SUM(CASE WHEN currency = 'CAD $' THEN line_total END), 0) AS DECIMAL(18,2)) AS total_CAD_USD,
  CAST(COALESCE(SUM(CASE WHEN currency = '￥' THEN line_total END), 0) AS DECIMAL(18,2)) AS total_JPY,
  CAST(COALESCE(SUM(CASE WHEN currency = '€' THEN line_total END), 0) AS DECIMAL(18,2)) AS total_EUR
FROM lines
WHERE price IS NOT NULL
GROUP BY 1
