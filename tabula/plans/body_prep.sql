-- Every innermost [height, weight] group of the valid body lines, numbered within its line.
WITH g AS (
    SELECT line_id, sex,
           list_transform(regexp_extract_all(replace(line, ' ', ''), '\[([^\[\]]*)\]', 1), lambda x: string_split(x, ',')) AS groups
    FROM body_lines
    WHERE sex IN ('male', 'female')
),
ok AS (
    SELECT * FROM g
    WHERE coalesce(list_bool_and(list_transform(groups, lambda f:
              len(f) >= 2
              AND regexp_full_match(f[1], '[+-]?[0-9]+(\.[0-9]+)?')
              AND regexp_full_match(f[2], '[+-]?[0-9]+(\.[0-9]+)?'))), true)
),
pairs AS (
    SELECT line_id, sex, unnest(range(len(groups))) AS pair_pos, unnest(groups) AS f FROM ok
),
bodies AS (
    SELECT line_id, sex, CAST(pair_pos AS INTEGER) AS pair_pos, CAST(f[1] AS DOUBLE) AS height,
           CAST(f[2] AS DOUBLE) AS weight, CASE sex WHEN 'male' THEN 1 ELSE 2 END AS category
    FROM pairs
)
SELECT line_id, pair_pos, height, weight, CAST(category AS INTEGER) AS category FROM bodies
