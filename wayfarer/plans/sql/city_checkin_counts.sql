-- Distinct ids, users and sessions per nearest city of each row's own point.
WITH pts AS (SELECT checkin_id, user_id, session_id, lat, lon FROM checkins WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
cv AS (
  SELECT city, country, country_code, lat, lon FROM cities
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
    AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
),
near AS (
  SELECT p.lat, p.lon, c.city, c.country, c.country_code,
         2 * 6371 * asin(sqrt(CASE WHEN pow(sin((radians(c.lat) - radians(p.lat)) / 2), 2)
           + cos(radians(p.lat)) * cos(radians(c.lat)) * pow(sin((radians(c.lon) - radians(p.lon)) / 2), 2) > 1 THEN 1.0 ELSE pow(sin((radians(c.lat) - radians(p.lat)) / 2), 2)
           + cos(radians(p.lat)) * cos(radians(c.lat)) * pow(sin((radians(c.lon) - radians(p.lon)) / 2), 2) END)) AS km
  FROM (SELECT DISTINCT lat, lon FROM pts) p, cv c
  QUALIFY row_number() OVER (PARTITION BY p.lat, p.lon ORDER BY km, c.city, c.country) = 1
)
SELECT n.city, n.country, count(DISTINCT p.checkin_id) AS n_checkins, count(DISTINCT p.user_id) AS n_users,
       count(DISTINCT p.session_id) AS n_sessions
FROM pts p JOIN near n ON p.lat = n.lat AND p.lon = n.lon
GROUP BY n.city, n.country
