-- Distinct events per stored rating value (NULL its own row), with whether the value is usable.
SELECT rating, coalesce(rating BETWEEN 1 AND 5, false) AS valid, count(*) AS events
FROM (SELECT DISTINCT user_id, item_id, rating, rated_at, loaded_at FROM movie_ratings)
GROUP BY rating
