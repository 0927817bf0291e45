-- The first twenty distinct flowers ordered by their hash value, then id.
WITH d AS (SELECT DISTINCT * FROM flowers),
k AS (SELECT *, CAST(('0x' || substr(md5('42:' || CAST(flower_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 AS u FROM d)
SELECT CAST(row_number() OVER (ORDER BY u, flower_id) AS INTEGER) AS rank,
       flower_id, sepal_length, sepal_width, petal_length, petal_width, species
FROM k
ORDER BY u, flower_id
LIMIT 20
