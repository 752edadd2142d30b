-- The spring tests with their measures filled by the verdict's mean.
WITH tests AS (
    SELECT * REPLACE (
        if(isfinite(bacteria), bacteria, NULL) AS bacteria, if(isfinite(nitrate), nitrate, NULL) AS nitrate
    )
    FROM spring_tests
)
SELECT * REPLACE (
    coalesce(bacteria, avg(bacteria) FILTER (verdict IS NOT NULL) OVER (PARTITION BY verdict)) AS bacteria,
    coalesce(nitrate, avg(nitrate) FILTER (verdict IS NOT NULL) OVER (PARTITION BY verdict)) AS nitrate
)
FROM tests
