-- Rows, ids, sessions, first and last valid time and active UTC days per user.
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(utc_time, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                 THEN try_strptime(utc_time, '%Y-%m-%d %H:%M:%S') END AS utc_ts
  FROM checkins
)
SELECT user_id, count(*) AS n_rows, count(DISTINCT checkin_id) AS n_checkins, count(DISTINCT session_id) AS n_sessions,
       min(utc_ts) AS first_utc, max(utc_ts) AS last_utc, count(DISTINCT CAST(utc_ts AS DATE)) AS n_days
FROM t GROUP BY user_id
