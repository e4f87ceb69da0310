-- Sessions whose rows carry two or more distinct users.
SELECT session_id, count(DISTINCT user_id) AS n_users, count(*) AS n_rows,
       min(user_id) AS min_user_id, max(user_id) AS max_user_id
FROM checkins GROUP BY session_id HAVING count(DISTINCT user_id) >= 2
