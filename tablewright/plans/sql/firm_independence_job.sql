-- Observed and expected firms per city and designation, beside the chi-square test.
WITH loaded AS (SELECT city, designation FROM firms WHERE length(city) <= 10 AND length(designation) <= 20),
grid AS (SELECT city, unnest((SELECT list(DISTINCT designation) FROM loaded)) AS designation FROM loaded GROUP BY city),
counts AS (
    SELECT grid.*, count(loaded.city) AS observed FROM grid LEFT JOIN loaded USING (city, designation) GROUP BY ALL
),
cells AS (
    SELECT *,
        sum(observed) OVER (PARTITION BY city) * sum(observed) OVER (PARTITION BY designation)
            / sum(observed) OVER () AS expected
    FROM counts
),
tested AS (
    SELECT *, sum((observed - expected) ** 2 / expected) OVER () AS statistic,
        (count(DISTINCT city) OVER () - 1) * (count(DISTINCT designation) OVER () - 1) AS dof
    FROM cells
)
SELECT *,
    -- The upper tail is a finite series, plus that of one degree of freedom if dof is odd.
    CASE WHEN dof = 0 THEN NULL WHEN statistic = 0 THEN 1 ELSE
        coalesce(list_sum([exp((dof / 2 - j) * ln(statistic / 2) - statistic / 2 - lgamma(dof / 2 - j + 1))
                           FOR j IN range(1, dof // 2 + 1)]), 0)
        + dof % 2 * CASE
            WHEN statistic < 9
            THEN 1 - list_sum([exp((k + 0.5) * ln(statistic / 2) - statistic / 2 - lgamma(k + 1.5))
                               FOR k IN range(100)])
            ELSE list_avg([exp(-statistic / 2 / sin((k + 0.5) * pi() / 1000) ** 2) FOR k IN range(500)])
        END
    END AS p_value
FROM tested
