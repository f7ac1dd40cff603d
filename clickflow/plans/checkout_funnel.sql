-- Devices per day that reach view, cart, checkout and purchase in this order.
WITH e AS (
  SELECT DISTINCT device_id, time_stamp AS t, collection,
    CASE WHEN time_stamp < 253402300800 THEN time_stamp // 86400 ELSE -1 END AS d
  FROM visit_events WHERE device_id IS NOT NULL AND time_stamp > 0
), s1 AS (
  SELECT device_id, d, min(t) AS t1 FROM e WHERE collection = 'product_page_view' GROUP BY ALL
), s2 AS (
  SELECT device_id, d, min(t) AS t2 FROM e JOIN s1 USING (device_id, d)
  WHERE collection = 'cart_add' AND t >= t1 GROUP BY ALL
), s3 AS (
  SELECT device_id, d, min(t) AS t3 FROM e JOIN s2 USING (device_id, d)
  WHERE collection = 'checkout' AND t >= t2 GROUP BY ALL
), s4 AS (
  SELECT DISTINCT device_id, d FROM e JOIN s3 USING (device_id, d)
  WHERE collection = 'checkout_success' AND t >= t3
)
SELECT CASE WHEN d >= 0 THEN DATE '1970-01-01' + d::INT END AS day,
  (SELECT count(*) FROM s1 WHERE s1.d = days.d) AS views,
  (SELECT count(*) FROM s2 WHERE s2.d = days.d) AS cart_adds,
  (SELECT count(*) FROM s3 WHERE s3.d = days.d) AS checkouts,
  (SELECT count(*) FROM s4 WHERE s4.d = days.d) AS successes
FROM (SELECT DISTINCT d FROM e) days
