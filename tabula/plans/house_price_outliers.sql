-- Listings against their district's least-squares line of price on area.
WITH h AS (
    SELECT list_transform(string_split(line, ';'), lambda x: trim(x)) AS names, trim(line) AS header
    FROM house_lines ORDER BY line_id LIMIT 1
),
t AS (
    SELECT l.line_id, trim(l.line) = h.header AS is_header, len(string_split(l.line, ';')) = len(h.names) AS width_ok,
           trim(string_split(l.line, ';')[list_position(h.names, 'square')]) AS sq,
           trim(string_split(l.line, ';')[list_position(h.names, 'price')]) AS pr,
           trim(string_split(l.line, ';')[list_position(h.names, 'district')]) AS district
    FROM house_lines l CROSS JOIN h
),
houses AS (
    SELECT line_id, district, TRY_CAST(sq AS DOUBLE) AS square, TRY_CAST(pr AS DOUBLE) AS price
    FROM t
    WHERE NOT is_header AND width_ok
      AND regexp_full_match(sq, '[+-]?[0-9]+(\.[0-9]+)?')
      AND regexp_full_match(pr, '[+-]?[0-9]+(\.[0-9]+)?')
),
centred AS (
    SELECT *, square - avg(square) OVER d AS x, avg(price) OVER d AS mean_price, price - avg(price) OVER d AS y,
           min(square) OVER d < max(square) OVER d AS varies
    FROM houses WINDOW d AS (PARTITION BY district)
),
fitted AS (
    SELECT *, mean_price + CASE WHEN varies THEN x * sum(x * y) OVER d / sum(x * x) OVER d ELSE 0 END AS expected
    FROM centred WINDOW d AS (PARTITION BY district)
)
SELECT line_id, district, square, price, expected,
       abs(price - expected) > 0.01
       AND abs(price - expected) > 3 * sqrt(avg((price - expected) ** 2) OVER (PARTITION BY district)) AS outlier
FROM fitted
