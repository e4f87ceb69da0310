-- Score and hit count of every tweet row.
WITH lex AS (
  SELECT word, CAST(min(p) AS INTEGER) AS polarity
  FROM (SELECT word, 1 AS p FROM positive_words UNION ALL SELECT word, -1 AS p FROM negative_words)
  GROUP BY word
),
t AS (SELECT row_number() OVER () AS rid, * FROM tweets),
tok AS (SELECT rid, unnest(string_split(text, ' ')) AS token FROM t),
s AS (SELECT tok.rid, sum(coalesce(l.polarity, 0)) AS score, count(l.polarity) AS n_hits
      FROM tok LEFT JOIN lex l ON tok.token = l.word GROUP BY tok.rid)
SELECT created_ms, screen_name, place_name, lang, CAST(coalesce(s.score, 0) AS BIGINT) AS score,
       coalesce(s.n_hits, 0) AS n_hits
FROM t LEFT JOIN s USING (rid)
