-- Every college's point and fitted value for each candidate indicator.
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
SELECT row_id, f.name AS feature, f.z AS x, t.z AS y,
    regr_slope(t.z, f.z) OVER (PARTITION BY f.name) * f.z AS fitted
FROM standardized AS f JOIN standardized AS t USING (row_id)
WHERE f.name IN ('sc1', 'sc5', 'sc6', 'sc8', 'sc10', 'sc12') AND t.name = 'tc' AND f.varies AND t.varies
