-- Mean score per tweet and counts of positive and negative tweets per US city.
WITH lex AS (
  SELECT word, CAST(min(p) AS INTEGER) AS polarity
  FROM (SELECT word, 1 AS p FROM positive_words UNION ALL SELECT word, -1 AS p FROM negative_words)
  GROUP BY word
),
t AS (SELECT row_number() OVER () AS rid, * FROM tweets WHERE lang = 'en' AND country_code = 'US' AND place_type = 'city'),
tok AS (SELECT rid, unnest(string_split(text, ' ')) AS token FROM t),
s AS (SELECT tok.rid, sum(coalesce(l.polarity, 0)) AS score FROM tok LEFT JOIN lex l ON tok.token = l.word GROUP BY tok.rid),
per AS (SELECT t.place_name AS city, coalesce(s.score, 0) AS score FROM t LEFT JOIN s USING (rid))
SELECT city, count(*) AS n_tweets, CAST(sum(score) AS BIGINT) AS score, sum(score) / count(*) AS mean_score,
       count(*) FILTER (WHERE score > 0) AS n_positive, count(*) FILTER (WHERE score < 0) AS n_negative
FROM per GROUP BY city
