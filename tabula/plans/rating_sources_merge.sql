-- Latest valid rating per user and title over the rating events and the raw rating file.
WITH f AS (
    SELECT string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f FROM rating_lines
),
file AS (
    SELECT CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS item_id, CAST(f[3] AS FLOAT) AS rating,
           make_timestamp(CAST(f[4] AS BIGINT) * 1000000) AS rated_at, 0 AS event
    FROM f
    WHERE CASE WHEN len(f) >= 4 AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[2], '-?[0-9]+')
                    AND regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(f[4], '[0-9]{1,10}')
               THEN coalesce(TRY_CAST(f[1] AS INTEGER) IS NOT NULL AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
                    AND CAST(f[3] AS DOUBLE) BETWEEN 1 AND 5, false)
               ELSE false END
),
both_sources AS (
    SELECT * FROM file
    UNION ALL
    SELECT user_id, item_id, rating, CAST(rated_at AS TIMESTAMP), 1 FROM movie_ratings WHERE rating BETWEEN 1 AND 5
),
ranked AS (
    SELECT *, min(event) OVER p < max(event) OVER p AS in_both,
           row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC, event DESC) AS place
    FROM both_sources WINDOW p AS (PARTITION BY user_id, item_id)
)
SELECT user_id, item_id, rating, rated_at, CASE event WHEN 1 THEN 'events' ELSE 'file' END AS source, in_both
FROM ranked WHERE place = 1
