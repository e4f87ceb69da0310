-- Rows more than an hour behind the greatest valid time of all earlier rows in table order.
WITH t AS (SELECT checkin_id, utc_time, CASE WHEN regexp_full_match(utc_time, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(utc_time, '%Y-%m-%d %H:%M:%S') END AS utc_ts, row_number() OVER () AS pos FROM checkins),
h AS (
  SELECT *, max(utc_ts) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water FROM t
)
SELECT checkin_id, utc_time, high_water, CAST(epoch(high_water) - epoch(utc_ts) AS BIGINT) AS lateness_s
FROM h
WHERE utc_ts IS NOT NULL AND epoch(high_water) - epoch(utc_ts) > 3600
