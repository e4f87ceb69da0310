-- One row per check-in id: its last row in table order, with repeat counts.
WITH r AS (SELECT *, row_number() OVER () AS pos FROM checkins),
g AS (
  SELECT checkin_id, count(*) AS n_rows,
         count(DISTINCT (checkin_id, user_id, session_id, utc_time, tz_offset_min, lat, lon, category, subcategory)) AS n_versions,
         max(pos) AS last_pos
  FROM r GROUP BY checkin_id
)
SELECT r.checkin_id, r.user_id, r.session_id, r.utc_time, r.tz_offset_min, r.lat, r.lon, r.category, r.subcategory,
       g.n_rows, g.n_versions
FROM g JOIN r ON r.pos = g.last_pos
