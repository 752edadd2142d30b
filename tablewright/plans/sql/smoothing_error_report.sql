-- How far each kind of bin smoothing moves the totals.
WITH totals AS (
    SELECT *, male_10 + male_20 + male_30 + male_40 + male_50
        + female_10 + female_20 + female_30 + female_40 + female_50 AS total
    FROM footfall
),
smoothed AS (
    SELECT *, round(avg(total) OVER bin) AS mean, round(median(total) OVER bin) AS median,
        floor(total / bin_width + 0.5) * bin_width AS boundary
    FROM (SELECT total, unnest([100, 500]) AS bin_width FROM totals WHERE total IS NOT NULL)
    WINDOW bin AS (PARTITION BY bin_width, floor(total / bin_width))
)
SELECT bin_width, technique, count(*) AS n_rows, count(DISTINCT x) AS n_levels,
    avg(abs(x - total)) AS mean_abs_error, sqrt(avg((x - total) ** 2)) AS rms_error,
    max(abs(x - total))::BIGINT AS max_abs_error
FROM smoothed UNPIVOT (x FOR technique IN (mean, median, boundary))
GROUP BY bin_width, technique
