-- Per word: reviews containing it, total occurrences, reviews per polarity.
WITH docs AS (
    SELECT review_id, polarity, list_filter(string_split(text, ' '), lambda w: w <> '') AS words
    FROM review_lines WHERE text IS NOT NULL
),
tf AS (
    SELECT review_id, polarity, word, count(*) AS tf
    FROM (SELECT review_id, polarity, unnest(words) AS word FROM docs)
    GROUP BY review_id, polarity, word
)
SELECT word, count(*) AS docs, CAST(sum(tf) AS BIGINT) AS occurrences,
       count(*) FILTER (WHERE polarity = 'pos') AS pos_docs,
       count(*) FILTER (WHERE polarity = 'neg') AS neg_docs
FROM tf GROUP BY word
