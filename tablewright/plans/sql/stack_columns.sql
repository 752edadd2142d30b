-- The five pollutants as one signal.
WITH numbered AS (SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS row_no, count(*) OVER () AS n FROM air_readings)
SELECT (list_position(['so2', 'no2', 'co', 'o3', 'pm10'], pollutant) - 1) * n + row_no AS pos,
    pollutant, row_id, if(isfinite(x), x, NULL) AS reading
FROM numbered UNPIVOT INCLUDE NULLS (x FOR pollutant IN (so2, no2, co, o3, pm10))
