-- The chi-square test of city against designation in each listing year.
WITH cells AS (
    SELECT listed_year, a, b, count(*) AS observed,
        sum(count(*)) OVER (PARTITION BY listed_year, a) * sum(count(*)) OVER (PARTITION BY listed_year, b)
            / sum(count(*)) OVER (PARTITION BY listed_year) AS expected
    FROM (SELECT listed_year, city AS a, designation AS b FROM firms)
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY listed_year, a, b
),
tests AS (
    -- An empty cell adds just its expected count, and all expected counts sum to the row count.
    SELECT listed_year, sum(observed)::BIGINT AS n_rows,
        greatest(sum((observed - expected) ** 2 / expected) + sum(observed - expected), 0) AS statistic,
        (count(DISTINCT a) - 1) * (count(DISTINCT b) - 1) AS dof
    FROM cells
    GROUP BY listed_year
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
FROM tests
