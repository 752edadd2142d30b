-- The spring tests with each measure filled from the other.
WITH tests AS (
    SELECT * REPLACE (
        if(isfinite(bacteria), bacteria, NULL) AS bacteria, if(isfinite(nitrate), nitrate, NULL) AS nitrate
    )
    FROM spring_tests
),
complete AS (SELECT * FROM tests WHERE bacteria IS NOT NULL AND nitrate IS NOT NULL),
bacteria_line AS (
    SELECT regr_slope(bacteria, nitrate) AS slope, regr_intercept(bacteria, nitrate) AS intercept
    FROM complete HAVING count(DISTINCT nitrate) > 1
),
nitrate_line AS (
    SELECT regr_slope(nitrate, bacteria) AS slope, regr_intercept(nitrate, bacteria) AS intercept
    FROM complete HAVING count(DISTINCT bacteria) > 1
)
SELECT * REPLACE (
    coalesce(bacteria, (SELECT slope * nitrate + intercept FROM bacteria_line)) AS bacteria,
    coalesce(nitrate, (SELECT slope * bacteria + intercept FROM nitrate_line)) AS nitrate
)
FROM tests
