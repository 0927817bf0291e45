-- Every distinct event row exactly once.
SELECT DISTINCT user_id, item_id, rating, rated_at, loaded_at FROM movie_ratings
