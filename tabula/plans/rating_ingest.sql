-- Typed ratings of the valid lines of the raw tab-separated file.
WITH s AS (
    SELECT line_id, line, string_split(line, chr(9)) AS f FROM rating_lines
),
r AS (
    SELECT line_id, line, f,
           CASE
               WHEN line = '' THEN 'empty'
               WHEN len(f) < 3 THEN 'few_fields'
               WHEN NOT coalesce(regexp_full_match(f[1], '-?[0-9]+')
                    AND TRY_CAST(f[1] AS DECIMAL(38, 0)) BETWEEN -2147483648 AND 2147483647, false) THEN 'bad_user'
               WHEN NOT coalesce(regexp_full_match(f[2], '-?[0-9]+')
                    AND TRY_CAST(f[2] AS DECIMAL(38, 0)) BETWEEN -2147483648 AND 2147483647, false) THEN 'bad_item'
               WHEN NOT coalesce(regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?'), false) THEN 'bad_rating'
               ELSE 'ok'
           END AS reason
    FROM s
)
SELECT line_id, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS item_id, CAST(f[3] AS FLOAT) AS rating
FROM r WHERE reason = 'ok'
