-- The five most frequent listed words per US city; ties by word.
WITH lex AS (
  SELECT word, CAST(min(p) AS INTEGER) AS polarity
  FROM (SELECT word, 1 AS p FROM positive_words UNION ALL SELECT word, -1 AS p FROM negative_words)
  GROUP BY word
),
tok AS (SELECT place_name AS city, unnest(string_split(text, ' ')) AS token FROM tweets WHERE lang = 'en' AND country_code = 'US' AND place_type = 'city'),
c AS (SELECT city, token AS word, l.polarity, count(*) AS n FROM tok JOIN lex l ON tok.token = l.word GROUP BY 1, 2, 3)
SELECT city, CAST(row_number() OVER (PARTITION BY city ORDER BY n DESC, word) AS INTEGER) AS rank, word, polarity, n
FROM c QUALIFY rank <= 5
