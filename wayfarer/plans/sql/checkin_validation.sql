-- Quarantined check-in rows with the first failed rule.
SELECT checkin_id, utc_time, tz_offset_min, lat, lon,
       CASE WHEN (CASE WHEN regexp_full_match(utc_time, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(utc_time, '%Y-%m-%d %H:%M:%S') END) IS NULL THEN 'bad_time'
            WHEN NOT coalesce(lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, false) THEN 'bad_point'
            WHEN tz_offset_min IS NULL OR tz_offset_min NOT BETWEEN -720 AND 840 THEN 'bad_offset' END AS reason
FROM checkins
WHERE (CASE WHEN regexp_full_match(utc_time, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(utc_time, '%Y-%m-%d %H:%M:%S') END) IS NULL OR NOT coalesce(lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, false)
   OR tz_offset_min IS NULL OR tz_offset_min NOT BETWEEN -720 AND 840
