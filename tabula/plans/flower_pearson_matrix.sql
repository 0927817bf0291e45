-- Pearson coefficient of every ordered pair of measurements over complete distinct flowers.
WITH d AS (
    SELECT DISTINCT * FROM flowers
    WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL AND petal_length IS NOT NULL AND petal_width IS NOT NULL
),
long AS (
    SELECT flower_id, 0 AS k, sepal_length AS x FROM d
    UNION ALL SELECT flower_id, 1, sepal_width FROM d
    UNION ALL SELECT flower_id, 2, petal_length FROM d
    UNION ALL SELECT flower_id, 3, petal_width FROM d
),
pairs AS (SELECT a.k AS i, b.k AS j, a.x AS xa, b.x AS xb FROM long a JOIN long b USING (flower_id))
SELECT CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j,
       CASE WHEN i = j THEN 1.0 ELSE covar_samp(xa, xb) / nullif(stddev_samp(xa) * stddev_samp(xb), 0) END AS r
FROM pairs GROUP BY i, j
