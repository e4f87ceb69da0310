-- First and last valid time per session and the whole seconds between them.
WITH u AS (SELECT session_id, CASE WHEN regexp_full_match(utc_time, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(utc_time, '%Y-%m-%d %H:%M:%S') END AS utc_ts FROM checkins)
SELECT session_id, min(utc_ts) AS first_utc, max(utc_ts) AS last_utc,
       CAST(epoch(max(utc_ts)) - epoch(min(utc_ts)) AS BIGINT) AS duration_s, count(*) AS n_rows
FROM u WHERE utc_ts IS NOT NULL GROUP BY session_id
