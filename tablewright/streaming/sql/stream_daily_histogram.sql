-- Rows per day and bucket of the total.
WITH totals AS (
    SELECT *, male_10 + male_20 + male_30 + male_40 + male_50
        + female_10 + female_20 + female_30 + female_40 + female_50 AS total
    FROM footfall
)
SELECT counted_at::DATE AS count_date, floor(total / 100)::BIGINT AS bucket, count(*) AS frequency
FROM totals
WHERE counted_at IS NOT NULL AND total IS NOT NULL
GROUP BY count_date, bucket
