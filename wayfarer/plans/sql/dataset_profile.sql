-- Five exact distinct counts over every check-in row and every city row.
SELECT c.n_users, c.n_checkins, c.n_sessions, k.n_countries, k.n_cities
FROM (SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT checkin_id) AS n_checkins,
             count(DISTINCT session_id) AS n_sessions FROM checkins) c,
     (SELECT count(DISTINCT country) AS n_countries, count(DISTINCT (city, country)) AS n_cities FROM cities) k
