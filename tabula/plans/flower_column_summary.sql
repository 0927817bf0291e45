-- Per measurement over distinct flowers: count, max, mean, min, sample variance, non-zeros.
WITH d AS (SELECT DISTINCT * FROM flowers)
SELECT 'sepal_length' AS column_name, count(sepal_length) AS n, max(sepal_length) AS max, avg(sepal_length) AS mean, min(sepal_length) AS min,
       CASE WHEN count(sepal_length) = 1 THEN 0.0 ELSE var_samp(sepal_length) END AS variance,
       count(*) FILTER (WHERE sepal_length <> 0) AS nonzeros FROM d
UNION ALL
SELECT 'sepal_width' AS column_name, count(sepal_width) AS n, max(sepal_width) AS max, avg(sepal_width) AS mean, min(sepal_width) AS min,
       CASE WHEN count(sepal_width) = 1 THEN 0.0 ELSE var_samp(sepal_width) END AS variance,
       count(*) FILTER (WHERE sepal_width <> 0) AS nonzeros FROM d
UNION ALL
SELECT 'petal_length' AS column_name, count(petal_length) AS n, max(petal_length) AS max, avg(petal_length) AS mean, min(petal_length) AS min,
       CASE WHEN count(petal_length) = 1 THEN 0.0 ELSE var_samp(petal_length) END AS variance,
       count(*) FILTER (WHERE petal_length <> 0) AS nonzeros FROM d
UNION ALL
SELECT 'petal_width' AS column_name, count(petal_width) AS n, max(petal_width) AS max, avg(petal_width) AS mean, min(petal_width) AS min,
       CASE WHEN count(petal_width) = 1 THEN 0.0 ELSE var_samp(petal_width) END AS variance,
       count(*) FILTER (WHERE petal_width <> 0) AS nonzeros FROM d
