-- Mean rainfall of each year as a share of every station's own mean.
WITH v AS (
    SELECT station_id, line_id, unnest(range(len(string_split(line, ',')))) AS pos, trim(unnest(string_split(line, ','))) AS x
    FROM rain_lines WHERE layout = 'pairs'
),
vals AS (
    SELECT station_id, line_id, pos, TRY_CAST(x AS DOUBLE) AS value
    FROM v
    WHERE x <> '' AND station_id NOT IN (
        SELECT station_id FROM v WHERE x <> '' AND NOT regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?')
    )
),
numbered AS (
    SELECT station_id, value, value > 1000 AS is_year,
           row_number() OVER (PARTITION BY station_id, value > 1000 ORDER BY line_id, pos) AS seq
    FROM vals
),
counts AS (
    SELECT station_id, avg(value) FILTER (WHERE NOT is_year) AS normal FROM numbered GROUP BY station_id
    HAVING count(*) FILTER (WHERE is_year) = count(*) FILTER (WHERE NOT is_year)
)
SELECT y.value AS year, count(DISTINCT y.station_id) AS stations, avg(r.value / c.normal) AS of_normal
FROM numbered y
JOIN numbered r ON y.station_id = r.station_id AND y.seq = r.seq AND y.is_year AND NOT r.is_year
JOIN counts c ON c.station_id = y.station_id AND c.normal > 0
GROUP BY y.value
