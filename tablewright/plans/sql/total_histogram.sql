-- Rows per bucket of the total, and the bucket's share of a sample of 2,000.
WITH totals AS (
    SELECT *, male_10 + male_20 + male_30 + male_40 + male_50
        + female_10 + female_20 + female_30 + female_40 + female_50 AS total
    FROM footfall
)
SELECT floor(total / 100)::BIGINT AS bucket, count(*) AS frequency,
    least(count(*), count(*) * 2000 // sum(count(*)) OVER ())::BIGINT AS quota
FROM totals
WHERE total IS NOT NULL
GROUP BY bucket
