-- Means and correlation of men and women in their twenties at each site.
SELECT site_id, count(*) AS n_rows, avg(x) AS male_mean, avg(y) AS female_mean,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r
FROM (SELECT site_id, male_20 AS x, female_20 AS y FROM footfall)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY site_id
