-- Distinct ids and users per stored (category, subcategory) pair; NULL is its own label.
SELECT category, subcategory, count(DISTINCT checkin_id) AS n_checkins, count(DISTINCT user_id) AS n_users
FROM checkins GROUP BY category, subcategory
