-- Moves and distinct sessions per ordered pair of different nearest cities on consecutive usable rows.
WITH u AS (SELECT *, CASE WHEN regexp_full_match(utc_time, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(utc_time, '%Y-%m-%d %H:%M:%S') END AS utc_ts FROM checkins),
legs AS (
  SELECT session_id, user_id, checkin_id, utc_ts, lat, lon,
         row_number() OVER w AS seq,
         lag(lat) OVER w AS plat, lag(lon) OVER w AS plon, lag(checkin_id) OVER w AS pid, lag(utc_ts) OVER w AS pts
  FROM u WHERE utc_ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
  WINDOW w AS (PARTITION BY session_id ORDER BY utc_ts, checkin_id, lat, lon)
),
cv AS (SELECT city, country, lat, lon FROM cities WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
near AS (
  SELECT p.lat, p.lon, c.city, c.country, 2 * 6371 * asin(sqrt(CASE WHEN pow(sin((radians(c.lat) - radians(p.lat)) / 2), 2) + cos(radians(p.lat)) * cos(radians(c.lat)) * pow(sin((radians(c.lon) - radians(p.lon)) / 2), 2) > 1 THEN 1.0 ELSE pow(sin((radians(c.lat) - radians(p.lat)) / 2), 2) + cos(radians(p.lat)) * cos(radians(c.lat)) * pow(sin((radians(c.lon) - radians(p.lon)) / 2), 2) END)) AS km
  FROM (SELECT DISTINCT lat, lon FROM legs) p, cv c
  QUALIFY row_number() OVER (PARTITION BY p.lat, p.lon ORDER BY km, c.city, c.country) = 1
),
placed AS (SELECT l.*, n.city, n.country FROM legs l JOIN near n ON l.lat = n.lat AND l.lon = n.lon),
m AS (
  SELECT session_id, lag(city) OVER w AS from_city, lag(country) OVER w AS from_country,
         city AS to_city, country AS to_country, seq
  FROM placed WINDOW w AS (PARTITION BY session_id ORDER BY seq)
)
SELECT from_city, from_country, to_city, to_country, count(*) AS n_moves, count(DISTINCT session_id) AS n_sessions
FROM m WHERE seq > 1 AND NOT (from_city = to_city AND from_country = to_country)
GROUP BY 1, 2, 3, 4
