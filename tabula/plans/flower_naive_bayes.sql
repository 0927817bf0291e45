-- Multinomial naive Bayes by its closed form: argmax over classes of
-- ln(n_c + 1) + sum_j x_j ln((S_cj + 1) / (S_c + 4)), ties to the smaller label.
WITH lab AS (
    SELECT flower_id, sepal_length AS x0, sepal_width AS x1, petal_length AS x2, petal_width AS x3,
           CASE species WHEN 'Iris-setosa' THEN 0 WHEN 'Iris-versicolor' THEN 1 ELSE 2 END AS label,
           CAST(('0x' || substr(md5('42:' || CAST(flower_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 AS u
    FROM (SELECT DISTINCT * FROM flowers)
    WHERE species IN ('Iris-setosa', 'Iris-versicolor', 'Iris-virginica')
      AND sepal_length >= 0 AND sepal_width >= 0 AND petal_length >= 0 AND petal_width >= 0
),
model AS (
    SELECT label AS c, count(*) AS n_c, sum(x0) AS s0, sum(x1) AS s1, sum(x2) AS s2, sum(x3) AS s3,
           sum(x0) + sum(x1) + sum(x2) + sum(x3) AS s
    FROM lab WHERE u < 0.8 GROUP BY label
),
scores AS (
    SELECT t.flower_id, t.label, m.c,
           ln(m.n_c + 1) + t.x0 * ln((m.s0 + 1) / (m.s + 4)) + t.x1 * ln((m.s1 + 1) / (m.s + 4))
           + t.x2 * ln((m.s2 + 1) / (m.s + 4)) + t.x3 * ln((m.s3 + 1) / (m.s + 4)) AS score
    FROM lab t CROSS JOIN model m WHERE t.u >= 0.8
)
SELECT flower_id, CAST(label AS INTEGER) AS label, CAST(c AS INTEGER) AS prediction
FROM (SELECT *, row_number() OVER (PARTITION BY flower_id ORDER BY score DESC, c) AS rn FROM scores)
WHERE rn = 1
