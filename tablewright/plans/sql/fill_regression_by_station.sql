-- NO2 and CO filled from each other by each station's lines.
WITH readings AS (
    SELECT row_id, station_id, if(isfinite(no2), no2, NULL) AS n, if(isfinite(co), co, NULL) AS c FROM air_readings
),
lines AS (
    SELECT station_id,
        if(count(DISTINCT c) > 1, regr_slope(n, c), NULL) AS n_slope, regr_intercept(n, c) AS n_intercept,
        if(count(DISTINCT n) > 1, regr_slope(c, n), NULL) AS c_slope, regr_intercept(c, n) AS c_intercept
    FROM readings
    WHERE n IS NOT NULL AND c IS NOT NULL
    GROUP BY station_id
)
SELECT row_id, station_id, coalesce(n, n_slope * c + n_intercept) AS no2, coalesce(c, c_slope * n + c_intercept) AS co
FROM readings LEFT JOIN lines USING (station_id)
