-- Check-in ids near US listed cities next to the tweet sentiment of the same city name.
WITH pts AS (SELECT checkin_id, lat, lon FROM checkins WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
cv AS (SELECT city, country, country_code, lat, lon FROM cities WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
near AS (
  SELECT p.lat, p.lon, c.city, c.country, c.country_code,
         2 * 6371 * asin(sqrt(CASE WHEN pow(sin((radians(c.lat) - radians(p.lat)) / 2), 2)
           + cos(radians(p.lat)) * cos(radians(c.lat)) * pow(sin((radians(c.lon) - radians(p.lon)) / 2), 2) > 1 THEN 1.0 ELSE pow(sin((radians(c.lat) - radians(p.lat)) / 2), 2)
           + cos(radians(p.lat)) * cos(radians(c.lat)) * pow(sin((radians(c.lon) - radians(p.lon)) / 2), 2) END)) AS km
  FROM (SELECT DISTINCT lat, lon FROM pts) p, cv c
  QUALIFY row_number() OVER (PARTITION BY p.lat, p.lon ORDER BY km, c.city, c.country) = 1
),
act AS (
  SELECT n.city, count(DISTINCT p.checkin_id) AS n_checkins
  FROM pts p JOIN near n ON p.lat = n.lat AND p.lon = n.lon WHERE n.country_code = 'US' GROUP BY n.city
),
lex AS (
  SELECT word, CAST(min(p) AS INTEGER) AS polarity
  FROM (SELECT word, 1 AS p FROM positive_words UNION ALL SELECT word, -1 AS p FROM negative_words)
  GROUP BY word
),
t AS (SELECT row_number() OVER () AS rid, * FROM tweets WHERE lang = 'en' AND country_code = 'US' AND place_type = 'city'),
tok AS (SELECT rid, unnest(string_split(text, ' ')) AS token FROM t),
s AS (SELECT tok.rid, sum(coalesce(l.polarity, 0)) AS score FROM tok LEFT JOIN lex l ON tok.token = l.word GROUP BY tok.rid),
snt AS (
  SELECT place_name AS city, count(*) AS n_tweets, CAST(coalesce(sum(s.score), 0) AS BIGINT) AS score
  FROM t LEFT JOIN s USING (rid) GROUP BY place_name
)
SELECT a.city, a.n_checkins, snt.n_tweets, snt.score FROM act a JOIN snt USING (city)
