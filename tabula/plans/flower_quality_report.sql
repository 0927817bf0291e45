-- Rows found by each data check; checks after 'repeated' run over distinct flower ids.
WITH d AS (SELECT DISTINCT * FROM flowers)
SELECT 'rows' AS "check", (SELECT count(*) FROM flowers) AS rows_found
UNION ALL SELECT 'repeated', (SELECT count(*) FROM flowers) - (SELECT count(*) FROM d)
UNION ALL SELECT 'null_measure', count(*) FROM d
    WHERE sepal_length IS NULL OR sepal_width IS NULL OR petal_length IS NULL OR petal_width IS NULL
UNION ALL SELECT 'not_positive', count(*) FROM d
    WHERE sepal_length <= 0 OR sepal_width <= 0 OR petal_length <= 0 OR petal_width <= 0
UNION ALL SELECT 'over_30', count(*) FROM d
    WHERE sepal_length > 30 OR sepal_width > 30 OR petal_length > 30 OR petal_width > 30
UNION ALL SELECT 'species_null', count(*) FROM d WHERE species IS NULL
UNION ALL SELECT 'species_unknown', count(*) FROM d
    WHERE species IS NOT NULL AND species NOT IN ('Iris-setosa', 'Iris-versicolor', 'Iris-virginica')
UNION ALL SELECT 'usable', count(*) FROM d
    WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL AND petal_length IS NOT NULL
      AND petal_width IS NOT NULL AND species IN ('Iris-setosa', 'Iris-versicolor', 'Iris-virginica')
