-- Quarantined tweet rows with the first failed rule; a post with neither coordinate has no point.
WITH r AS (
  SELECT created_ms, screen_name, lat, lon,
         CASE WHEN created_ms IS NULL OR created_ms <= 0 THEN 'bad_time'
              WHEN text IS NULL THEN 'no_text'
              WHEN NOT (lat IS NULL AND lon IS NULL) AND NOT coalesce(lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, false) THEN 'bad_point' END AS reason
  FROM tweets
)
SELECT * FROM r WHERE reason IS NOT NULL
