-- Per title: current raters (latest valid rating per user), their mean, sample deviation and
-- extremes, and distinct valid events.
WITH d AS (SELECT DISTINCT user_id, item_id, rating, rated_at, loaded_at FROM movie_ratings),
v AS (SELECT * FROM d WHERE rating BETWEEN 1 AND 5),
cur AS (
    SELECT user_id, item_id, rating, rated_at FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC) AS rn FROM v
    ) WHERE rn = 1
)
SELECT c.item_id, count(*) AS raters, avg(CAST(c.rating AS DOUBLE)) AS mean_rating,
       CASE WHEN count(*) < 2 THEN NULL ELSE stddev_samp(CAST(c.rating AS DOUBLE)) END AS stddev,
       min(c.rating) AS min_rating, max(c.rating) AS max_rating,
       (SELECT count(*) FROM v WHERE v.item_id = c.item_id) AS events
FROM cur c GROUP BY c.item_id
