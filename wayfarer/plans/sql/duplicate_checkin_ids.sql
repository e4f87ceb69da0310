-- Ids delivered more than once, with the number of distinct full-row versions.
SELECT checkin_id, count(*) AS n_rows,
       count(DISTINCT (checkin_id, user_id, session_id, utc_time, tz_offset_min, lat, lon, category, subcategory)) AS n_versions,
       count(DISTINCT (checkin_id, user_id, session_id, utc_time, tz_offset_min, lat, lon, category, subcategory)) > 1 AS conflicting
FROM checkins GROUP BY checkin_id HAVING count(*) >= 2
