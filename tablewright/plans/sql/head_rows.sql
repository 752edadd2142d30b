-- The first ten foot traffic rows with their totals.
WITH totals AS (
    SELECT *, male_10 + male_20 + male_30 + male_40 + male_50
        + female_10 + female_20 + female_30 + female_40 + female_50 AS total
    FROM footfall
)
SELECT row_id, (row_number() OVER (ORDER BY row_id) - 1)::INTEGER AS row_no, COLUMNS('male_'), total
FROM totals
ORDER BY row_id
LIMIT 10
