-- The unfilled indicators ranked by their correlation with the employment rate.
WITH points AS (
    SELECT feature, if(isfinite(v), v, NULL) AS x, if(isfinite(tc), tc, NULL) AS y
    FROM college_indicators UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS('^sc')))
),
correlations AS (
    SELECT feature, feature_no, count(x) AS n_rows, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r
    FROM (SELECT 'sc' || range AS feature, range AS feature_no FROM range(1, 13))
    LEFT JOIN (FROM points WHERE x IS NOT NULL AND y IS NOT NULL) USING (feature)
    GROUP BY ALL
)
SELECT feature, n_rows, r,
    (row_number() OVER (ORDER BY round(abs(r), 9) DESC NULLS LAST, feature_no))::INTEGER AS rank_no,
    rank_no <= 6 AND r IS NOT NULL AS selected
FROM correlations
