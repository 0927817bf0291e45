-- Sum over rows of v[i] v[j] for every position pair.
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
),
e AS (SELECT vec_id, unnest(range(len(vec))) AS j, unnest(vec) AS x FROM v)
SELECT CAST(a.j AS INTEGER) AS i, CAST(b.j AS INTEGER) AS j, sum(a.x * b.x) AS value
FROM e a JOIN e b USING (vec_id) GROUP BY a.j, b.j
