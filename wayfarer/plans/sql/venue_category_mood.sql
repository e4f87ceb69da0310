-- Sentiment of English posts with a check-in of the category at most 0.5 km away.
WITH lex AS (
  SELECT word, CAST(min(p) AS INTEGER) AS polarity
  FROM (SELECT word, 1 AS p FROM positive_words UNION ALL SELECT word, -1 AS p FROM negative_words)
  GROUP BY word
),
t AS (
  SELECT row_number() OVER () AS rid, lat, lon, text FROM tweets
  WHERE lang = 'en' AND lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
),
tok AS (SELECT rid, unnest(string_split(text, ' ')) AS token FROM t),
s AS (SELECT rid, coalesce(sum(polarity), 0) AS score FROM tok LEFT JOIN lex ON token = word GROUP BY rid),
v AS (
  SELECT DISTINCT category, lat, lon FROM checkins
  WHERE category <> '' AND lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
),
near AS (
  SELECT DISTINCT t.rid, v.category FROM t JOIN v ON abs(t.lat - v.lat) < 0.01
  WHERE 2 * 6371 * asin(sqrt(least(1.0, pow(sin((radians(v.lat) - radians(t.lat)) / 2), 2)
    + cos(radians(t.lat)) * cos(radians(v.lat)) * pow(sin((radians(v.lon) - radians(t.lon)) / 2), 2)))) <= 0.5
)
SELECT category, count(*) AS n_tweets, CAST(sum(score) AS BIGINT) AS score, sum(score) / count(*) AS mean_score
FROM near JOIN s USING (rid) GROUP BY category
