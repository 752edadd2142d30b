-- The spring tests with their measures filled by the mean.
WITH tests AS (
    SELECT * REPLACE (
        if(isfinite(bacteria), bacteria, NULL) AS bacteria, if(isfinite(nitrate), nitrate, NULL) AS nitrate
    )
    FROM spring_tests
)
SELECT * REPLACE (
    coalesce(bacteria, avg(bacteria) OVER ()) AS bacteria, coalesce(nitrate, avg(nitrate) OVER ()) AS nitrate
)
FROM tests
