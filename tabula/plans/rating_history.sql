-- Every valid rating with the time of the same user's next rating of the title.
WITH v AS (
    SELECT user_id, item_id, rated_at, max(rating) AS rating
    FROM movie_ratings WHERE rating BETWEEN 1 AND 5
    GROUP BY user_id, item_id, rated_at
)
SELECT user_id, item_id, rating, rated_at AS valid_from,
       lead(rated_at) OVER (PARTITION BY user_id, item_id ORDER BY rated_at) AS valid_to
FROM v
