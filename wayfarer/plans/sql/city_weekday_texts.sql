-- All counted texts of each US city and weekday joined by one space, ordered by time, then text.
SELECT place_name AS city, dayname(epoch_ms(created_ms)) AS weekday, count(*) AS n_tweets,
       string_agg(text, ' ' ORDER BY created_ms, text) AS text
FROM tweets WHERE lang = 'en' AND country_code = 'US' AND place_type = 'city' GROUP BY 1, 2
