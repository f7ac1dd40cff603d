-- Priced cart lines of kept checkout messages, one row per cart item.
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
SELECT partition, "offset", CAST(line_no AS INTEGER) AS line_no,
  to_timestamp(time_stamp) AS event_time, CAST(product_id AS INTEGER) AS product_id,
  CAST(amount AS INTEGER) AS amount, price, currency, line_total
FROM lines WHERE price IS NOT NULL
