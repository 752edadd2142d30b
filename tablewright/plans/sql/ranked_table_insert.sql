-- Every foot traffic row's place in the order of totals.
WITH totals AS (
    SELECT *, male_10 + male_20 + male_30 + male_40 + male_50
        + female_10 + female_20 + female_30 + female_40 + female_50 AS total
    FROM footfall
)
SELECT row_id, site_id, total, row_number() OVER (ORDER BY total NULLS LAST, row_id) - 1 AS rank_no
FROM totals
