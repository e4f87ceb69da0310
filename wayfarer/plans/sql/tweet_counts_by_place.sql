-- Rows and distinct posters per stored (country_code, place_type, lang).
SELECT country_code, place_type, lang, count(*) AS n_tweets, count(DISTINCT screen_name) AS n_posters
FROM tweets GROUP BY country_code, place_type, lang
