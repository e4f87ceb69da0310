-- Number of sessions for each session row count.
SELECT session_length, count(*) AS n_sessions
FROM (SELECT session_id, count(*) AS session_length FROM checkins GROUP BY session_id)
GROUP BY session_length
