-- Every spring test under each of the five treatments of its gaps.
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
SELECT 'drop' AS technique, row_id, verdict, bacteria, nitrate FROM tests WHERE COLUMNS(*) IS NOT NULL
UNION ALL
SELECT 'constant', row_id, coalesce(verdict, '0'), coalesce(bacteria, 0), coalesce(nitrate, 0) FROM tests
UNION ALL
SELECT 'mean', row_id, verdict, coalesce(bacteria, avg(bacteria) OVER ()), coalesce(nitrate, avg(nitrate) OVER ())
FROM tests
UNION ALL
SELECT 'class_mean', row_id, verdict,
    coalesce(bacteria, avg(bacteria) FILTER (verdict IS NOT NULL) OVER (PARTITION BY verdict)),
    coalesce(nitrate, avg(nitrate) FILTER (verdict IS NOT NULL) OVER (PARTITION BY verdict))
FROM tests
UNION ALL
SELECT 'regression', row_id, verdict,
    coalesce(bacteria, (SELECT slope * nitrate + intercept FROM bacteria_line)),
    coalesce(nitrate, (SELECT slope * bacteria + intercept FROM nitrate_line))
FROM tests
