-- Each UTC day's ten most-rated titles over distinct valid events at most a day late.
WITH c AS (
    SELECT DISTINCT user_id, item_id, rating, rated_at, loaded_at FROM movie_ratings
    WHERE rating BETWEEN 1 AND 5 AND epoch_us(loaded_at) - epoch_us(rated_at) <= 86400000000
),
per AS (SELECT CAST(timezone('UTC', rated_at) AS DATE) AS day, item_id, count(*) AS ratings FROM c GROUP BY 1, 2)
SELECT day, CAST(rank AS INTEGER) AS rank, item_id, ratings FROM (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY ratings DESC, item_id) AS rank FROM per
) WHERE rank <= 10
