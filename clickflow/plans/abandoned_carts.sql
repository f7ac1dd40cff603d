-- Products added to a cart and not bought in or after the second of the last addition.
WITH e AS (
  SELECT * FROM visit_events WHERE device_id IS NOT NULL AND time_stamp > 0
), added AS (
  SELECT device_id, product_id, max(time_stamp) AS last_added
  FROM e WHERE collection = 'cart_add' AND product_id IS NOT NULL GROUP BY ALL
), bought AS (
  SELECT device_id, time_stamp, unnest(cart_products).product_id AS product_id
  FROM e WHERE collection = 'checkout_success'
), addresses AS (
  SELECT device_id, email_address FROM e WHERE regexp_matches(email_address, '[^\s\pZ]')
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY time_stamp DESC, email_address) = 1
)
SELECT device_id, product_id, last_added, email_address
FROM added LEFT JOIN addresses USING (device_id)
WHERE NOT EXISTS (
  SELECT 1 FROM bought b
  WHERE b.device_id = added.device_id AND b.product_id = added.product_id AND b.time_stamp >= last_added
)
