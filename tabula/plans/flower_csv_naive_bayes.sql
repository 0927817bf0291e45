-- The raw-CSV naive Bayes program: parse, drop lines with a negative measurement, split by
-- md5('42:' || line_id), fit the class sums on training lines, predict held-out lines.
WITH parts AS (
    SELECT line_id, string_split(rtrim(line, ','), ',') AS f FROM flower_lines
),
parsed AS (
    SELECT line_id,
           TRY_CAST(trim(f[1]) AS DOUBLE) AS x0, TRY_CAST(trim(f[2]) AS DOUBLE) AS x1,
           TRY_CAST(trim(f[3]) AS DOUBLE) AS x2, TRY_CAST(trim(f[4]) AS DOUBLE) AS x3,
           CASE f[5] WHEN 'Iris-setosa' THEN 0 WHEN 'Iris-versicolor' THEN 1 WHEN 'Iris-virginica' THEN 2 END AS label
    FROM parts
    WHERE len(f) = 5
      AND regexp_full_match(trim(f[1]), '[+-]?[0-9]+(\.[0-9]+)?')
      AND regexp_full_match(trim(f[2]), '[+-]?[0-9]+(\.[0-9]+)?')
      AND regexp_full_match(trim(f[3]), '[+-]?[0-9]+(\.[0-9]+)?')
      AND regexp_full_match(trim(f[4]), '[+-]?[0-9]+(\.[0-9]+)?')
      AND f[5] IN ('Iris-setosa', 'Iris-versicolor', 'Iris-virginica')
),
lab AS (
    SELECT *, CAST(('0x' || substr(md5('42:' || CAST(line_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 AS u FROM parsed WHERE x0 >= 0 AND x1 >= 0 AND x2 >= 0 AND x3 >= 0
),
model AS (
    SELECT label AS c, count(*) AS n_c, sum(x0) AS s0, sum(x1) AS s1, sum(x2) AS s2, sum(x3) AS s3,
           sum(x0) + sum(x1) + sum(x2) + sum(x3) AS s
    FROM lab WHERE u < 0.8 GROUP BY label
),
scores AS (
    SELECT t.line_id, t.label, m.c,
           ln(m.n_c + 1) + t.x0 * ln((m.s0 + 1) / (m.s + 4)) + t.x1 * ln((m.s1 + 1) / (m.s + 4))
           + t.x2 * ln((m.s2 + 1) / (m.s + 4)) + t.x3 * ln((m.s3 + 1) / (m.s + 4)) AS score
    FROM lab t CROSS JOIN model m WHERE t.u >= 0.8
)
SELECT line_id, CAST(label AS INTEGER) AS label, CAST(c AS INTEGER) AS prediction
FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY score DESC, c) AS rn FROM scores)
WHERE rn = 1
