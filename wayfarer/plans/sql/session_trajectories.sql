-- One ordered list of usable points per session.
WITH u AS (SELECT *, CASE WHEN regexp_full_match(utc_time, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(utc_time, '%Y-%m-%d %H:%M:%S') END AS utc_ts FROM checkins)
SELECT session_id, count(*) AS n_points,
       list({'checkin_id': checkin_id, 'utc_ts': utc_ts, 'lat': lat, 'lon': lon} ORDER BY utc_ts, checkin_id, lat, lon) AS points
FROM u WHERE utc_ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 GROUP BY session_id
