-- Words on both lists with their line counts on each list.
SELECT p.word, p.n_positive, n.n_negative
FROM (SELECT word, count(*) AS n_positive FROM positive_words GROUP BY word) p
JOIN (SELECT word, count(*) AS n_negative FROM negative_words GROUP BY word) n USING (word)
