-- Distinct ids and users per local weekday and local hour.
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(utc_time, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                 THEN try_strptime(utc_time, '%Y-%m-%d %H:%M:%S') END + to_minutes(tz_offset_min) AS local_time
  FROM checkins
)
SELECT dayname(local_time) AS weekday, CAST(hour(local_time) AS INTEGER) AS local_hour,
       count(DISTINCT checkin_id) AS n_checkins, count(DISTINCT user_id) AS n_users
FROM t WHERE local_time IS NOT NULL GROUP BY 1, 2
