-- Pages of each device's visits; a visit ends where more than 1800 seconds pass.
WITH e AS (
  SELECT DISTINCT device_id, time_stamp AS t, _id, nullif(regexp_extract(current_url, '^[^?#]*'), '') AS page
  FROM visit_events WHERE device_id IS NOT NULL AND time_stamp > 0
), gaps AS (
  SELECT device_id, t, coalesce(t - lag(t) OVER (PARTITION BY device_id ORDER BY t) > 1800, true) AS starts
  FROM (SELECT DISTINCT device_id, t FROM e)
), numbered AS (
  SELECT device_id, t, sum(starts::INT) OVER (PARTITION BY device_id ORDER BY t) AS session_no FROM gaps
), pages AS (
  SELECT *, lag(page) OVER (PARTITION BY device_id, session_no ORDER BY t, _id, page) AS before
  FROM e JOIN numbered USING (device_id, t) WHERE page IS NOT NULL
), paths AS (
  SELECT device_id, session_no, list(page ORDER BY t, _id, page) AS path
  FROM pages WHERE page IS DISTINCT FROM before GROUP BY ALL
)
SELECT device_id, session_no::BIGINT AS session_no, min(t) AS start_time, max(t) AS end_time,
  coalesce(any_value(path), []) AS path
FROM numbered LEFT JOIN paths USING (device_id, session_no) GROUP BY device_id, session_no
