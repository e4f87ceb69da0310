-- Legs with positive length that imply travel faster than 1000 km/h.
WITH u AS (SELECT *, CASE WHEN regexp_full_match(utc_time, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(utc_time, '%Y-%m-%d %H:%M:%S') END AS utc_ts FROM checkins),
legs AS (
  SELECT session_id, user_id, checkin_id, utc_ts, lat, lon,
         row_number() OVER w AS seq,
         lag(lat) OVER w AS plat, lag(lon) OVER w AS plon, lag(checkin_id) OVER w AS pid, lag(utc_ts) OVER w AS pts
  FROM u WHERE utc_ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
  WINDOW w AS (PARTITION BY session_id ORDER BY utc_ts, checkin_id, lat, lon)
),
l AS (
  SELECT session_id, pid AS prev_checkin_id, checkin_id, 2 * 6371 * asin(sqrt(CASE WHEN pow(sin((radians(lat) - radians(plat)) / 2), 2) + cos(radians(plat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(plon)) / 2), 2) > 1 THEN 1.0 ELSE pow(sin((radians(lat) - radians(plat)) / 2), 2) + cos(radians(plat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(plon)) / 2), 2) END)) AS leg_km,
         CAST(epoch(utc_ts) - epoch(pts) AS BIGINT) AS gap_s
  FROM legs WHERE seq > 1
)
SELECT *, CASE WHEN gap_s <> 0 THEN leg_km * 3600 / gap_s END AS speed_kmh
FROM l WHERE leg_km > 0 AND (gap_s = 0 OR leg_km * 3600 / gap_s > 1000)
