-- Unbroken runs of each user's usable check-ins, in path order, whose nearest city is not the user's home city.
WITH pts AS (
  SELECT *, CASE WHEN regexp_full_match(utc_time, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(utc_time, '%Y-%m-%d %H:%M:%S') END AS utc_ts
  FROM checkins WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
),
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
placed AS (SELECT p.*, n.city, n.country FROM pts p JOIN near n ON p.lat = n.lat AND p.lon = n.lon),
per_city AS (SELECT user_id, city, country, count(DISTINCT checkin_id) AS n FROM placed GROUP BY 1, 2, 3),
home AS (SELECT * FROM per_city QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, city, country) = 1),
flagged AS (
  SELECT p.*, (p.city, p.country) <> (h.city, h.country) AS away
  FROM placed p JOIN home h USING (user_id) WHERE utc_ts IS NOT NULL
),
numbered AS (
  SELECT *, away AND NOT coalesce(lag(away) OVER (PARTITION BY user_id ORDER BY utc_ts, checkin_id, lat, lon), false) AS begins,
         row_number() OVER (PARTITION BY user_id ORDER BY utc_ts, checkin_id, lat, lon) AS seq
  FROM flagged
),
trip AS (SELECT *, sum(begins::BIGINT) OVER (PARTITION BY user_id ORDER BY seq) AS trip_no FROM numbered),
dest AS (
  SELECT user_id, trip_no, city, country FROM trip WHERE away GROUP BY 1, 2, 3, 4
  QUALIFY row_number() OVER (PARTITION BY user_id, trip_no ORDER BY count(DISTINCT checkin_id) DESC, city, country) = 1
)
SELECT t.user_id, CAST(t.trip_no AS BIGINT) AS trip_no, min(utc_ts) AS start_utc, max(utc_ts) AS end_utc,
       count(DISTINCT checkin_id) AS n_checkins, count(DISTINCT (t.city, t.country)) AS n_cities,
       any_value(d.city) AS dest_city, any_value(d.country) AS dest_country
FROM trip t JOIN dest d ON t.user_id = d.user_id AND t.trip_no = d.trip_no
WHERE away GROUP BY t.user_id, t.trip_no
