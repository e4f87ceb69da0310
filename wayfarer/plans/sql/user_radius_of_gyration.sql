-- RMS great-circle distance of each user's valid points from their mean point.
WITH p AS (SELECT user_id, lat, lon FROM checkins WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
c AS (SELECT user_id, count(*) AS n_points, avg(lat) AS centre_lat, avg(lon) AS centre_lon FROM p GROUP BY user_id)
SELECT c.user_id, c.n_points, c.centre_lat, c.centre_lon,
       sqrt(avg(pow(2 * 6371 * asin(sqrt(CASE WHEN pow(sin((radians(c.centre_lat) - radians(p.lat)) / 2), 2) + cos(radians(p.lat)) * cos(radians(c.centre_lat)) * pow(sin((radians(c.centre_lon) - radians(p.lon)) / 2), 2) > 1 THEN 1.0 ELSE pow(sin((radians(c.centre_lat) - radians(p.lat)) / 2), 2) + cos(radians(p.lat)) * cos(radians(c.centre_lat)) * pow(sin((radians(c.centre_lon) - radians(p.lon)) / 2), 2) END)), 2))) AS radius_km
FROM p JOIN c USING (user_id) GROUP BY c.user_id, c.n_points, c.centre_lat, c.centre_lon
