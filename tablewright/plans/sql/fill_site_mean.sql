-- Foot traffic with gaps filled by the site's means.
SELECT row_id, site_id,
    coalesce(male_10, avg(male_10) FILTER (site_id IS NOT NULL) OVER site) AS male_10,
    coalesce(male_20, avg(male_20) FILTER (site_id IS NOT NULL) OVER site) AS male_20,
    coalesce(male_30, avg(male_30) FILTER (site_id IS NOT NULL) OVER site) AS male_30,
    coalesce(male_40, avg(male_40) FILTER (site_id IS NOT NULL) OVER site) AS male_40,
    coalesce(male_50, avg(male_50) FILTER (site_id IS NOT NULL) OVER site) AS male_50,
    coalesce(female_10, avg(female_10) FILTER (site_id IS NOT NULL) OVER site) AS female_10,
    coalesce(female_20, avg(female_20) FILTER (site_id IS NOT NULL) OVER site) AS female_20,
    coalesce(female_30, avg(female_30) FILTER (site_id IS NOT NULL) OVER site) AS female_30,
    coalesce(female_40, avg(female_40) FILTER (site_id IS NOT NULL) OVER site) AS female_40,
    coalesce(female_50, avg(female_50) FILTER (site_id IS NOT NULL) OVER site) AS female_50
FROM footfall
WINDOW site AS (PARTITION BY site_id)
