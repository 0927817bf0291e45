-- Per title and UTC hour of rating: distinct valid events at most a day late, and their mean.
WITH c AS (
    SELECT DISTINCT user_id, item_id, rating, rated_at, loaded_at FROM movie_ratings
    WHERE rating BETWEEN 1 AND 5 AND epoch_us(loaded_at) - epoch_us(rated_at) <= 86400000000
)
SELECT item_id, to_timestamp(floor(epoch_us(rated_at) / 3600000000) * 3600) AS window_start,
       count(*) AS ratings, avg(CAST(rating AS DOUBLE)) AS mean_rating
FROM c GROUP BY 1, 2
