-- Pearson coefficient of year and rainfall over the pairs of all balanced stations.
WITH f AS (
    SELECT station_id, line_id, string_split(line, ',') AS fields FROM rain_lines WHERE layout = 'pairs'
),
v AS (
    SELECT station_id, line_id, unnest(range(len(fields))) AS pos, trim(unnest(fields)) AS x FROM f
),
vals AS (
    SELECT station_id, line_id, pos, CAST(x AS DOUBLE) AS value
    FROM v WHERE regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?')
),
numbered AS (
    SELECT station_id, value, value > 1000 AS is_year,
           row_number() OVER (PARTITION BY station_id, value > 1000 ORDER BY line_id, pos) AS seq
    FROM vals
),
counts AS (
    SELECT s.station_id,
           count(*) FILTER (WHERE n.is_year) AS years,
           count(*) FILTER (WHERE NOT n.is_year) AS rains
    FROM (SELECT DISTINCT station_id FROM rain_lines WHERE layout = 'pairs') s
    LEFT JOIN numbered n USING (station_id)
    GROUP BY s.station_id
),
pairs AS (
    SELECT y.station_id, CAST(y.seq AS INTEGER) AS seq, y.value AS year, r.value AS rain
    FROM numbered y JOIN numbered r ON y.station_id = r.station_id AND y.seq = r.seq
    WHERE y.is_year AND NOT r.is_year
      AND y.station_id IN (SELECT station_id FROM counts WHERE years = rains)
)
SELECT count(*) AS n, count(DISTINCT station_id) AS stations,
       covar_samp(year, rain) / nullif(stddev_samp(year) * stddev_samp(rain), 0) AS r
FROM pairs
