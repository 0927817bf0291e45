-- Elastic-net least squares with one standardised feature in closed form:
-- slope = sign(r) max(|r| - 0.8 lambda, 0) / (1 + 0.2 lambda) sy / sx with lambda = 0.3 / sy.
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
),
s AS (SELECT *, CAST(('0x' || substr(md5('42:' || CAST(line_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 AS u FROM houses),
tr AS (
    SELECT count(*) AS n, avg(square) AS mx, avg(price) AS my, stddev_pop(square) AS sx,
           stddev_pop(price) AS sy, corr(square, price) AS r
    FROM s WHERE u < 0.8
),
coef AS (
    SELECT n, mx, my,
           sign(r) * greatest(abs(r) - 0.8 * (0.3 / sy), 0) / (1 + 0.2 * (0.3 / sy)) * sy / sx AS slope
    FROM tr
)
SELECT c.n AS n_train,
       (SELECT count(*) FROM s WHERE u >= 0.8) AS n_test,
       c.slope AS slope,
       c.my - c.slope * c.mx AS intercept,
       (SELECT sqrt(avg(power(price - (c.my - c.slope * c.mx + c.slope * square), 2))) FROM s WHERE u >= 0.8) AS rmse
FROM coef c
