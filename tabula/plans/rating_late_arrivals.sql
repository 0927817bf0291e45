-- Per UTC day of arrival: rows, rows over 1 h and 24 h late, largest lag in seconds, repeats.
WITH c AS (
    SELECT user_id, item_id, rating, rated_at, loaded_at, count(*) AS c,
           epoch_us(loaded_at) - epoch_us(rated_at) AS lag
    FROM movie_ratings GROUP BY user_id, item_id, rating, rated_at, loaded_at
)
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS day,
       CAST(sum(c) AS BIGINT) AS rows,
       CAST(coalesce(sum(c) FILTER (WHERE lag > 3600000000), 0) AS BIGINT) AS late_1h,
       CAST(coalesce(sum(c) FILTER (WHERE lag > 86400000000), 0) AS BIGINT) AS late_24h,
       CAST(floor(max(lag) / 1000000.0) AS BIGINT) AS max_lag_seconds,
       CAST(sum(c - 1) AS BIGINT) AS repeats
FROM c GROUP BY 1
