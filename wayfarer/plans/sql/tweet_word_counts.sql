-- Occurrences of each exact space-separated token over all tweets.
SELECT token, count(*) AS n FROM (SELECT unnest(string_split(text, ' ')) AS token FROM tweets) GROUP BY token
