-- Each user's nearest city holding most of the user's distinct ids; ties to smaller city, then country.
WITH pts AS (SELECT checkin_id, user_id, lat, lon FROM checkins WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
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
),
placed AS (SELECT p.user_id, p.checkin_id, n.city, n.country FROM pts p JOIN near n ON p.lat = n.lat AND p.lon = n.lon),
per_city AS (SELECT user_id, city, country, count(DISTINCT checkin_id) AS n FROM placed GROUP BY 1, 2, 3),
home AS (SELECT * FROM per_city QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, city, country) = 1),
total AS (SELECT user_id, count(DISTINCT checkin_id) AS n_total FROM placed GROUP BY 1)
SELECT h.user_id, h.city, h.country, h.n AS n_home, t.n_total, h.n / t.n_total AS share
FROM home h JOIN total t USING (user_id)
