-- Distinct users and ids per UTC day of a valid time.
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(utc_time, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                 THEN try_strptime(utc_time, '%Y-%m-%d %H:%M:%S') END AS utc_ts
  FROM checkins
)
SELECT CAST(utc_ts AS DATE) AS day, count(DISTINCT user_id) AS n_users, count(DISTINCT checkin_id) AS n_checkins
FROM t WHERE utc_ts IS NOT NULL GROUP BY 1
