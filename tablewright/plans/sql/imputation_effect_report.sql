-- Each pollutant's count, mean and spread after each treatment of its gaps.
WITH cells AS (
    SELECT row_id, station_id, pollutant, if(isfinite(v), v, NULL) AS x
    FROM air_readings UNPIVOT INCLUDE NULLS (v FOR pollutant IN (so2, no2, co, o3, pm10))
),
treated AS (
    SELECT pollutant,
        if(count(x) OVER (PARTITION BY row_id) = 5, x, NULL) AS "drop",
        coalesce(x, 0) AS constant,
        coalesce(x, avg(x) OVER (PARTITION BY pollutant)) AS mean,
        coalesce(x, avg(x) FILTER (station_id IS NOT NULL) OVER (PARTITION BY pollutant, station_id)) AS class_mean
    FROM cells
    UNION ALL BY NAME
    SELECT unnest(['so2', 'no2', 'co', 'o3', 'pm10']) AS pollutant
)
SELECT technique, pollutant, count(x) AS n_values, avg(x) AS mean_value, stddev_pop(x) AS std_value
FROM treated UNPIVOT INCLUDE NULLS (x FOR technique IN ("drop", constant, mean, class_mean))
GROUP BY technique, pollutant
