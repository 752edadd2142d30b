-- The chi-square test of every pair of the four categorical firm attributes.
WITH pairs (pair_no, column_a, column_b) AS (
    VALUES (1, 'city', 'designation'), (2, 'city', 'industry'), (3, 'city', 'listed_year'),
        (4, 'designation', 'industry'), (5, 'designation', 'listed_year'), (6, 'industry', 'listed_year')
),
members (pair_no, a, b) AS (
    SELECT 1, city, designation FROM firms
    UNION ALL SELECT 2, city, industry FROM firms
    UNION ALL SELECT 3, city, listed_year::VARCHAR FROM firms
    UNION ALL SELECT 4, designation, industry FROM firms
    UNION ALL SELECT 5, designation, listed_year::VARCHAR FROM firms
    UNION ALL SELECT 6, industry, listed_year::VARCHAR FROM firms
),
cells AS (
    SELECT pair_no, a, b, count(*) AS observed,
        sum(count(*)) OVER (PARTITION BY pair_no, a) * sum(count(*)) OVER (PARTITION BY pair_no, b)
            / sum(count(*)) OVER (PARTITION BY pair_no) AS expected
    FROM members
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY pair_no, a, b
),
tests AS (
    -- An empty cell adds just its expected count, and all expected counts sum to the row count.
    SELECT pair_no, sum(observed)::BIGINT AS n_rows,
        greatest(sum((observed - expected) ** 2 / expected) + sum(observed - expected), 0) AS statistic,
        (count(DISTINCT a) - 1) * (count(DISTINCT b) - 1) AS dof
    FROM cells
    GROUP BY pair_no
)
SELECT column_a, column_b, coalesce(n_rows, 0) AS n_rows, statistic, dof,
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
FROM pairs LEFT JOIN tests USING (pair_no)
