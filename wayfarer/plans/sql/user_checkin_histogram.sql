-- Number of users for each count of distinct check-in ids.
SELECT n_checkins, count(*) AS n_users
FROM (SELECT user_id, count(DISTINCT checkin_id) AS n_checkins FROM checkins GROUP BY user_id)
GROUP BY n_checkins
