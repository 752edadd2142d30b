-- Each site's contribution to the chi-square test of site against bucket of the total.
WITH totals AS (
    SELECT *, male_10 + male_20 + male_30 + male_40 + male_50
        + female_10 + female_20 + female_30 + female_40 + female_50 AS total
    FROM footfall
),
cells AS (
    SELECT site_id, bucket, count(*) AS observed,
        sum(count(*)) OVER (PARTITION BY site_id) * sum(count(*)) OVER (PARTITION BY bucket)
            / sum(count(*)) OVER () AS expected
    FROM (SELECT site_id, floor(total / 100) AS bucket FROM totals)
    WHERE site_id IS NOT NULL AND bucket IS NOT NULL
    GROUP BY site_id, bucket
),
sites AS (
    -- An empty cell adds just its expected count, and a site's expected counts sum to its rows.
    SELECT site_id, sum(observed)::BIGINT AS n_rows,
        greatest(sum((observed - expected) ** 2 / expected) + sum(observed - expected), 0) AS contribution
    FROM cells
    GROUP BY site_id
),
sums AS (
    SELECT sum(contribution) AS statistic, (count(*) - 1) * (SELECT count(DISTINCT bucket) - 1 FROM cells) AS dof
    FROM sites
),
test AS (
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
    FROM sums
)
SELECT *,
    (SELECT statistic FROM test) AS statistic, (SELECT dof FROM test) AS dof, (SELECT p_value FROM test) AS p_value
FROM sites
