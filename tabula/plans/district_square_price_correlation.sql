-- Per district: Pearson coefficient and least-squares slope of price on area.
WITH h AS (
    SELECT list_transform(string_split(line, ';'), lambda x: trim(x)) AS names, trim(line) AS header
    FROM house_lines ORDER BY line_id LIMIT 1
),
p AS (
    SELECT l.line_id, string_split(l.line, ';') AS f, trim(l.line) = h.header AS is_header, h.names
    FROM house_lines l CROSS JOIN h
),
t AS (
    SELECT line_id, is_header, len(f) = len(names) AS width_ok,
           trim(f[list_position(names, 'square')]) AS sq,
           trim(f[list_position(names, 'price')]) AS pr,
           trim(f[list_position(names, 'district')]) AS district
    FROM p
),
houses AS (
    SELECT line_id, TRY_CAST(sq AS DOUBLE) AS square, TRY_CAST(pr AS DOUBLE) AS price, district
    FROM t
    WHERE NOT is_header AND width_ok
      AND regexp_full_match(sq, '[+-]?[0-9]+(\.[0-9]+)?')
      AND regexp_full_match(pr, '[+-]?[0-9]+(\.[0-9]+)?')
)
SELECT district, count(*) AS n,
       covar_samp(square, price) / nullif(stddev_samp(square) * stddev_samp(price), 0) AS r,
       covar_samp(square, price) / nullif(var_samp(square), 0) AS slope
FROM houses GROUP BY district
