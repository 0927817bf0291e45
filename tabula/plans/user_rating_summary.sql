-- Per user with a valid rating: titles with a current rating, their mean, first and last valid
-- rating times, distinct invalid rows.
WITH d AS (SELECT DISTINCT user_id, item_id, rating, rated_at, loaded_at FROM movie_ratings),
v AS (SELECT * FROM d WHERE rating BETWEEN 1 AND 5),
cur AS (
    SELECT user_id, item_id, rating, rated_at FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC) AS rn FROM v
    ) WHERE rn = 1
)
SELECT c.user_id, count(*) AS titles, avg(CAST(c.rating AS DOUBLE)) AS mean_rating,
       (SELECT min(rated_at) FROM v WHERE v.user_id = c.user_id) AS first_rated_at,
       (SELECT max(rated_at) FROM v WHERE v.user_id = c.user_id) AS last_rated_at,
       (SELECT count(*) FROM d WHERE d.user_id = c.user_id
            AND (d.rating IS NULL OR NOT d.rating BETWEEN 1 AND 5)) AS invalid
FROM cur c GROUP BY c.user_id
