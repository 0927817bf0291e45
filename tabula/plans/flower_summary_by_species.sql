-- Per species as stored (NULL its own group) and per measurement: n, mean, sample stddev, min, max.
WITH d AS (SELECT DISTINCT * FROM flowers)
SELECT species, 'sepal_length' AS column_name, count(sepal_length) AS n, avg(sepal_length) AS mean,
       CASE WHEN count(sepal_length) < 2 THEN NULL ELSE stddev_samp(sepal_length) END AS stddev, min(sepal_length) AS min, max(sepal_length) AS max
FROM d GROUP BY species
UNION ALL
SELECT species, 'sepal_width' AS column_name, count(sepal_width) AS n, avg(sepal_width) AS mean,
       CASE WHEN count(sepal_width) < 2 THEN NULL ELSE stddev_samp(sepal_width) END AS stddev, min(sepal_width) AS min, max(sepal_width) AS max
FROM d GROUP BY species
UNION ALL
SELECT species, 'petal_length' AS column_name, count(petal_length) AS n, avg(petal_length) AS mean,
       CASE WHEN count(petal_length) < 2 THEN NULL ELSE stddev_samp(petal_length) END AS stddev, min(petal_length) AS min, max(petal_length) AS max
FROM d GROUP BY species
UNION ALL
SELECT species, 'petal_width' AS column_name, count(petal_width) AS n, avg(petal_width) AS mean,
       CASE WHEN count(petal_width) < 2 THEN NULL ELSE stddev_samp(petal_width) END AS stddev, min(petal_width) AS min, max(petal_width) AS max
FROM d GROUP BY species
