-- Each total's bin, the bin's size and mean, and the row's place in it.
WITH totals AS (
    SELECT *, male_10 + male_20 + male_30 + male_40 + male_50
        + female_10 + female_20 + female_30 + female_40 + female_50 AS total
    FROM footfall
),
placed AS (
    SELECT *, count(*) OVER bin AS bin_rows, avg(total) OVER bin AS bin_mean,
        row_number() OVER (bin ORDER BY total, row_id) AS place_no
    FROM (SELECT row_id, total, floor(total / 500)::BIGINT AS bin_no FROM totals WHERE total IS NOT NULL)
    WINDOW bin AS (PARTITION BY bin_no)
)
SELECT *, place_no IN (floor((bin_rows + 1) / 2), ceil((bin_rows + 1) / 2)) AS is_middle FROM placed
