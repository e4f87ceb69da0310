-- Share of tweet rows per language with at least one non-empty listed token.
WITH lex AS (
  SELECT word, CAST(min(p) AS INTEGER) AS polarity
  FROM (SELECT word, 1 AS p FROM positive_words UNION ALL SELECT word, -1 AS p FROM negative_words)
  GROUP BY word
),
t AS (SELECT row_number() OVER () AS rid, * FROM tweets),
tok AS (SELECT rid, unnest(string_split(text, ' ')) AS token FROM t),
hit AS (SELECT DISTINCT tok.rid FROM tok JOIN lex l ON tok.token = l.word WHERE tok.token <> '')
SELECT t.lang, count(*) AS n_tweets, count(hit.rid) AS n_hit, count(hit.rid) / count(*) AS hit_share
FROM t LEFT JOIN hit USING (rid) GROUP BY t.lang
