-- TF-IDF of every word in every review: tf ln((N + 1) / (df + 1)).
WITH docs AS (
    SELECT review_id, polarity, list_filter(string_split(text, ' '), lambda w: w <> '') AS words
    FROM review_lines WHERE text IS NOT NULL
),
tf AS (
    SELECT review_id, polarity, word, count(*) AS tf
    FROM (SELECT review_id, polarity, unnest(words) AS word FROM docs)
    GROUP BY review_id, polarity, word
),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
n AS (SELECT count(*) AS n FROM docs)
SELECT tf.review_id, tf.word, tf.tf, ln((n.n + 1.0) / (df.df + 1.0)) AS idf,
       tf.tf * ln((n.n + 1.0) / (df.df + 1.0)) AS weight
FROM tf JOIN df USING (word) CROSS JOIN n
