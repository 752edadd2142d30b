-- The entropy of each site's totals taken as weights.
WITH totals AS (
    SELECT *, male_10 + male_20 + male_30 + male_40 + male_50
        + female_10 + female_20 + female_30 + female_40 + female_50 AS total
    FROM footfall
),
shares AS (
    SELECT site_id, total, total / sum(total) OVER (PARTITION BY site_id) AS p
    FROM totals
    WHERE site_id IS NOT NULL AND total >= 0
)
SELECT site_id, count(*) AS n_rows, sum(total)::BIGINT AS weight,
    sum(CASE WHEN total > 0 THEN p * ln(1 / p) ELSE 0 END) AS entropy
FROM shares
GROUP BY site_id
