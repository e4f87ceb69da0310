-- Every distinct clean post with its sentiment score and, where it has a point, the nearest city.
WITH lex AS (
  SELECT word, CAST(min(p) AS INTEGER) AS polarity
  FROM (SELECT word, 1 AS p FROM positive_words UNION ALL SELECT word, -1 AS p FROM negative_words)
  GROUP BY word
),
clean AS (
  SELECT DISTINCT * FROM tweets
  WHERE created_ms > 0 AND text IS NOT NULL AND (lat IS NULL AND lon IS NULL
    OR lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)
),
t AS (SELECT row_number() OVER () AS rid, * FROM clean),
tok AS (SELECT rid, unnest(string_split(text, ' ')) AS token FROM t),
s AS (SELECT rid, sum(polarity) AS score, count(polarity) AS n_hits FROM tok LEFT JOIN lex ON token = word GROUP BY rid),
cv AS (
  SELECT city, country, country_code, lat, lon FROM cities
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
    AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
),
near AS (
  SELECT p.lat, p.lon, c.city, c.country, c.country_code,
         2 * 6371 * asin(sqrt(CASE WHEN pow(sin((radians(c.lat) - radians(p.lat)) / 2), 2)
           + cos(radians(p.lat)) * cos(radians(c.lat)) * pow(sin((radians(c.lon) - radians(p.lon)) / 2), 2) > 1 THEN 1.0 ELSE pow(sin((radians(c.lat) - radians(p.lat)) / 2), 2)
           + cos(radians(p.lat)) * cos(radians(c.lat)) * pow(sin((radians(c.lon) - radians(p.lon)) / 2), 2) END)) AS km
  FROM (SELECT DISTINCT lat, lon FROM t WHERE lat IS NOT NULL) p, cv c
  QUALIFY row_number() OVER (PARTITION BY p.lat, p.lon ORDER BY km, c.city, c.country) = 1
)
SELECT created_ms, make_timestamp(created_ms * 1000) AS posted_utc, country_name, t.country_code, place_type, place_name, lang, user_name,
       screen_name, tz_offset_s, n_friends, text, t.lat, t.lon, CAST(coalesce(s.score, 0) AS BIGINT) AS score, s.n_hits, n.city, n.country,
       n.km AS distance_km
FROM t JOIN s USING (rid) LEFT JOIN near n ON t.lat = n.lat AND t.lon = n.lon
