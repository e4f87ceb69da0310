-- Tweets and score per US city and UTC day.
WITH lex AS (
  SELECT word, CAST(min(p) AS INTEGER) AS polarity
  FROM (SELECT word, 1 AS p FROM positive_words UNION ALL SELECT word, -1 AS p FROM negative_words)
  GROUP BY word
),
t AS (
  SELECT row_number() OVER () AS rid, *, dayname(epoch_ms(created_ms)) AS weekday,
         CAST(epoch_ms(created_ms) AS DATE) AS day, CAST(hour(epoch_ms(created_ms)) AS INTEGER) AS hour
  FROM tweets WHERE lang = 'en' AND country_code = 'US' AND place_type = 'city'
),
tok AS (SELECT rid, unnest(string_split(text, ' ')) AS token FROM t),
s AS (SELECT tok.rid, sum(coalesce(l.polarity, 0)) AS score FROM tok LEFT JOIN lex l ON tok.token = l.word GROUP BY tok.rid)
SELECT place_name AS city, day, count(*) AS n_tweets, CAST(coalesce(sum(s.score), 0) AS BIGINT) AS score
FROM t LEFT JOIN s USING (rid)
GROUP BY place_name, day
