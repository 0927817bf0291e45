-- Per UTC day of rating over distinct events: events, valid ones, distinct users and titles,
-- mean valid rating.
WITH d AS (SELECT DISTINCT user_id, item_id, rating, rated_at, loaded_at FROM movie_ratings)
SELECT CAST(timezone('UTC', rated_at) AS DATE) AS day,
       count(*) AS events,
       count(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS valid,
       count(DISTINCT user_id) AS users,
       count(DISTINCT item_id) AS titles,
       avg(CAST(rating AS DOUBLE)) FILTER (WHERE rating BETWEEN 1 AND 5) AS mean_rating
FROM d GROUP BY 1
