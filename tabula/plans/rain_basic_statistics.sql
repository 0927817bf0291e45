-- All rainfall amounts pooled: count, max, mean, min, sample variance, non-zeros.
WITH v AS (
    SELECT station_id, trim(unnest(string_split(line, ','))) AS f FROM rain_lines WHERE layout = 'amounts'
),
amounts AS (
    SELECT station_id, CAST(f AS DOUBLE) AS amount FROM v WHERE regexp_full_match(f, '[+-]?[0-9]+(\.[0-9]+)?')
)
SELECT count(amount) AS n, max(amount) AS max, avg(amount) AS mean, min(amount) AS min,
       CASE WHEN count(amount) = 1 THEN 0.0 ELSE var_samp(amount) END AS variance,
       count(*) FILTER (WHERE amount <> 0) AS nonzeros
FROM amounts
