-- The 100 most frequent non-empty tokens of US city tweets that no word list covers.
WITH tok AS (SELECT unnest(string_split(text, ' ')) AS token FROM tweets WHERE lang = 'en' AND country_code = 'US' AND place_type = 'city'),
c AS (
  SELECT token, count(*) AS n FROM tok
  WHERE token <> '' AND token NOT IN (SELECT word FROM positive_words UNION SELECT word FROM negative_words)
  GROUP BY token
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, token) AS INTEGER) AS rank, token, n FROM c QUALIFY rank <= 100
