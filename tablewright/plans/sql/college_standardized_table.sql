-- The thirteen college columns mean-filled and as z-scores.
WITH cells AS (
    SELECT row_id, name, if(isfinite(v), v, NULL) AS x
    FROM college_indicators UNPIVOT INCLUDE NULLS (v FOR name IN (COLUMNS('^(sc|tc)')))
),
filled AS (SELECT *, coalesce(x, avg(x) OVER (PARTITION BY name)) AS filled_x FROM cells),
standardized AS (
    SELECT row_id, name, min(x) OVER w < max(x) OVER w AS varies, CASE
        WHEN filled_x IS NULL THEN NULL
        WHEN x IS NULL OR NOT varies THEN 0
        ELSE (x - avg(x) OVER w) / stddev_pop(filled_x) OVER w
    END AS z
    FROM filled
    WINDOW w AS (PARTITION BY name)
)
SELECT row_id,
    max(z) FILTER (name = 'sc1') AS sc1_n,
    max(z) FILTER (name = 'sc2') AS sc2_n,
    max(z) FILTER (name = 'sc3') AS sc3_n,
    max(z) FILTER (name = 'sc4') AS sc4_n,
    max(z) FILTER (name = 'sc5') AS sc5_n,
    max(z) FILTER (name = 'sc6') AS sc6_n,
    max(z) FILTER (name = 'sc7') AS sc7_n,
    max(z) FILTER (name = 'sc8') AS sc8_n,
    max(z) FILTER (name = 'sc9') AS sc9_n,
    max(z) FILTER (name = 'sc10') AS sc10_n,
    max(z) FILTER (name = 'sc11') AS sc11_n,
    max(z) FILTER (name = 'sc12') AS sc12_n,
    max(z) FILTER (name = 'tc') AS tc_n
FROM standardized
GROUP BY row_id
