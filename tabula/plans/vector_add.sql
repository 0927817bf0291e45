-- Element-wise sum of each row's vector and its second vector; NULL when either is unusable.
WITH b AS (
    SELECT vec_id, size, indices, vals, delta,
           CASE
               WHEN vals IS NULL OR size IS NULL OR size < 0 THEN false
               WHEN indices IS NULL THEN len(vals) = size
               ELSE len(indices) = len(vals)
                    AND coalesce(list_bool_and(list_transform(indices, lambda i: i IS NOT NULL AND i >= 0 AND i < size)), true)
                    AND len(list_distinct(indices)) = len(indices)
           END AS ok
    FROM feature_vectors
),
v AS (
    SELECT vec_id, size, delta,
           CASE WHEN indices IS NULL THEN vals
                ELSE list_transform(range(size), lambda k: CASE WHEN list_contains(indices, k)
                                                           THEN vals[list_position(indices, k)] ELSE 0.0 END)
           END AS vec
    FROM b WHERE ok
)
SELECT f.vec_id,
       CASE WHEN v.vec IS NOT NULL AND f.delta IS NOT NULL AND len(f.delta) = f.size
            THEN list_transform(range(f.size), lambda k: v.vec[k + 1] + f.delta[k + 1]) END AS total
FROM feature_vectors f LEFT JOIN v USING (vec_id)
