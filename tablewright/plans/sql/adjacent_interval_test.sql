-- The chi-square test of each complete pair of neighbouring enrolment intervals against the province.
WITH ranked AS (
    SELECT province, row_number() OVER (ORDER BY enrolled, row_id) - 1 AS rank_no
    FROM universities
    WHERE enrolled >= 0 AND province IS NOT NULL
),
cells AS (
    SELECT rank_no // 60 AS pair_no,
        count(*) FILTER (rank_no % 60 < 30) AS a, count(*) FILTER (rank_no % 60 >= 30) AS b, count(*) / 2 AS expected
    FROM ranked
    GROUP BY pair_no, province
),
pairs AS (
    SELECT pair_no, count(*) - 1 AS dof, sum(((a - expected) ** 2 + (b - expected) ** 2) / expected) AS statistic
    FROM cells
    GROUP BY pair_no
    HAVING sum(a + b) = 60
),
tests AS (
    SELECT pair_no, (dof + 1)::INTEGER AS n_classes, statistic,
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
    FROM pairs
)
SELECT *, coalesce(p_value > 0.35, false) AS would_merge FROM tests
