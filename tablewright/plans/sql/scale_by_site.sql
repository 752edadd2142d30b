-- Totals scaled three ways within each site.
WITH totals AS (
    SELECT *, male_10 + male_20 + male_30 + male_40 + male_50
        + female_10 + female_20 + female_30 + female_40 + female_50 AS total
    FROM footfall
)
SELECT row_id, site_id, total,
    (x - min(x) OVER site) / greatest(max(x) OVER site - min(x) OVER site, 1) AS min_max,
    (x - avg(x) OVER site) / if(max(x) OVER site > min(x) OVER site, stddev_pop(x) OVER site, 1) AS z_score,
    x / pow(10, length((max(abs(x)) OVER site)::VARCHAR)) AS decimal_scaled
FROM (SELECT *, if(site_id IS NULL, NULL, total) AS x FROM totals)
WINDOW site AS (PARTITION BY site_id)
