-- Air readings mean-filled and standardized by the statistics of their present values.
WITH cells AS (
    SELECT row_id, station_id, pollutant, if(isfinite(v), v, NULL) AS x
    FROM air_readings UNPIVOT INCLUDE NULLS (v FOR pollutant IN (so2, no2, co, o3, pm10))
),
scaled AS (
    SELECT *, CASE
        WHEN count(x) OVER w = 0 THEN NULL
        WHEN x IS NULL OR min(x) OVER w = max(x) OVER w THEN 0
        ELSE (x - avg(x) OVER w) / stddev_pop(x) OVER w
    END AS z
    FROM cells
    WINDOW w AS (PARTITION BY pollutant)
)
SELECT row_id, station_id,
    max(z) FILTER (pollutant = 'so2') AS so2,
    max(z) FILTER (pollutant = 'no2') AS no2,
    max(z) FILTER (pollutant = 'co') AS co,
    max(z) FILTER (pollutant = 'o3') AS o3,
    max(z) FILTER (pollutant = 'pm10') AS pm10,
    (5 - count(x))::INTEGER AS n_gaps
FROM scaled
GROUP BY row_id, station_id
