-- Local wall-clock time of every check-in row: valid UTC time plus its own offset.
WITH t AS (
  SELECT checkin_id, utc_time, tz_offset_min,
         CASE WHEN regexp_full_match(utc_time, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
              THEN try_strptime(utc_time, '%Y-%m-%d %H:%M:%S') END AS utc_ts
  FROM checkins
)
SELECT checkin_id, utc_time, tz_offset_min,
       utc_ts + to_minutes(tz_offset_min) AS local_time,
       strftime(utc_ts + to_minutes(tz_offset_min), '%Y-%m-%d %H:%M:%S') AS local_text
FROM t
