-- Word lists (split on single spaces, empty strings dropped) with class 0 for neg, 1 for pos.
SELECT review_id, CAST(CASE polarity WHEN 'neg' THEN 0 WHEN 'pos' THEN 1 END AS INTEGER) AS label,
       list_filter(string_split(text, ' '), lambda w: w <> '') AS words
FROM review_lines WHERE text IS NOT NULL
