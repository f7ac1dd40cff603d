-- Messages by the first reason their time_stamp is dropped, or ok.
WITH m AS (SELECT try(decode(value)) AS t FROM topic_messages)
SELECT reason, count(*) AS messages FROM (
  SELECT CASE
    WHEN t IS NULL OR NOT json_valid(t) OR json_type(t) <> 'OBJECT' THEN 'unparseable'
    WHEN json_type(t, '$.time_stamp') IS NULL THEN 'absent'
    WHEN json_type(t, '$.time_stamp') = 'NULL' THEN 'null'
    WHEN json_type(t, '$.time_stamp') NOT IN ('BIGINT', 'UBIGINT')
      OR CAST(json_extract(t, '$.time_stamp') AS HUGEINT) > 9223372036854775807 THEN 'not_integer'
    WHEN CAST(json_extract(t, '$.time_stamp') AS HUGEINT) <= 0 THEN 'non_positive'
    ELSE 'ok' END AS reason
  FROM m) GROUP BY reason
