-- Per user over distinct events: events, valid ones, sum of valid ratings, latest times.
WITH d AS (SELECT DISTINCT user_id, item_id, rating, rated_at, loaded_at FROM movie_ratings)
SELECT user_id, count(*) AS events,
       count(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS valid,
       coalesce(sum(CAST(rating AS DOUBLE)) FILTER (WHERE rating BETWEEN 1 AND 5), 0.0) AS rating_sum,
       max(rated_at) AS last_rated_at, max(loaded_at) AS last_loaded_at
FROM d GROUP BY user_id
