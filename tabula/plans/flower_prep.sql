-- Valid flower lines: five fields after dropping trailing empty ones, four decimal numbers
-- (spaces around allowed) and an exactly written class name with its fixed code.
WITH parts AS (
    SELECT line_id, string_split(rtrim(line, ','), ',') AS f
    FROM flower_lines
)
SELECT line_id,
       TRY_CAST(trim(f[1]) AS DOUBLE) AS sepal_length,
       TRY_CAST(trim(f[2]) AS DOUBLE) AS sepal_width,
       TRY_CAST(trim(f[3]) AS DOUBLE) AS petal_length,
       TRY_CAST(trim(f[4]) AS DOUBLE) AS petal_width,
       CAST(CASE f[5] WHEN 'Iris-setosa' THEN 0 WHEN 'Iris-versicolor' THEN 1 WHEN 'Iris-virginica' THEN 2 END AS INTEGER) AS label
FROM parts
WHERE len(f) = 5
  AND regexp_full_match(trim(f[1]), '[+-]?[0-9]+(\.[0-9]+)?')
  AND regexp_full_match(trim(f[2]), '[+-]?[0-9]+(\.[0-9]+)?')
  AND regexp_full_match(trim(f[3]), '[+-]?[0-9]+(\.[0-9]+)?')
  AND regexp_full_match(trim(f[4]), '[+-]?[0-9]+(\.[0-9]+)?')
  AND f[5] IN ('Iris-setosa', 'Iris-versicolor', 'Iris-virginica')
