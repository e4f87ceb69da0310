-- The last clean row of each check-in id in table order, with local time and nearest city.
WITH r AS (SELECT *, row_number() OVER () AS pos, CASE WHEN regexp_full_match(utc_time, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(utc_time, '%Y-%m-%d %H:%M:%S') END AS utc_ts FROM checkins),
pts AS (
  SELECT * FROM r
  WHERE utc_ts IS NOT NULL AND tz_offset_min BETWEEN -720 AND 840
    AND lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
  QUALIFY row_number() OVER (PARTITION BY checkin_id ORDER BY pos DESC) = 1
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
)
SELECT checkin_id, user_id, session_id, utc_ts, utc_ts + to_minutes(tz_offset_min) AS local_ts, lat, lon, category, subcategory,
       n.city, n.country, n.km AS distance_km
FROM pts JOIN near n USING (lat, lon)
