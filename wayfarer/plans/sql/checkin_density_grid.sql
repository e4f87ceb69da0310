-- Distinct ids and users per 0.1-degree cell.
SELECT CAST(floor(lat * 10) AS INTEGER) AS lat_cell, CAST(floor(lon * 10) AS INTEGER) AS lon_cell,
       count(DISTINCT checkin_id) AS n_checkins, count(DISTINCT user_id) AS n_users
FROM checkins WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 GROUP BY 1, 2
