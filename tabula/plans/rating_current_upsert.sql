-- The current-ratings table: latest valid rating per (user, title), greater rating on ties.
WITH d AS (SELECT DISTINCT user_id, item_id, rating, rated_at, loaded_at FROM movie_ratings),
v AS (SELECT * FROM d WHERE rating BETWEEN 1 AND 5),
cur AS (
    SELECT user_id, item_id, rating, rated_at FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC) AS rn FROM v
    ) WHERE rn = 1
)
SELECT user_id, item_id, rating, rated_at FROM cur
