-- Each filled indicator's correlation with the employment rate, and each candidate's tested line.
WITH points AS (
    SELECT row_id, feature, if(isfinite(v), v, NULL) AS x, if(isfinite(tc), tc, NULL) AS y
    FROM college_indicators UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS('^sc')))
),
filled AS (
    SELECT *, coalesce(x, avg(x) OVER w) AS filled_x, coalesce(y, avg(y) OVER w) AS filled_y
    FROM points
    WINDOW w AS (PARTITION BY feature)
),
correlations AS (
    SELECT feature, feature_no IN (1, 5, 6, 8, 10, 12) AS selected, count(row_id) AS n_rows,
        if(min(x) < max(x) AND min(y) < max(y), corr(filled_x, filled_y), NULL) AS r
    FROM (SELECT 'sc' || range AS feature, range AS feature_no FROM range(1, 13))
    LEFT JOIN filled USING (feature)
    GROUP BY ALL
),
tests AS (
    SELECT *,
        -- The incomplete beta function, by whichever of its two power series converges quickly.
        CASE
            WHEN n_rows < 3 OR r IS NULL THEN NULL
            WHEN r = 0 THEN 1
            WHEN 1 - r * r < 1e-14 THEN 0
            WHEN r * r < 0.5 AND r * r * n_rows < 9
            THEN 1 - list_sum([exp(lgamma(n_rows / 2 - 0.5 + k) - lgamma(1.5 + k) - lgamma(n_rows / 2 - 1)
                                   + (0.5 + k) * ln(r * r) + (n_rows / 2 - 1) * ln(1 - r * r)) FOR k IN range(200)])
            ELSE list_sum([exp(lgamma(n_rows / 2 - 0.5 + k) - lgamma(n_rows / 2 + k) - lgamma(0.5)
                               + (n_rows / 2 - 1 + k) * ln(1 - r * r) + 0.5 * ln(r * r))
                           FOR k IN range((50 / (r * r))::BIGINT)])
        END AS p
    FROM correlations
)
SELECT feature, r, selected,
    if(selected, r, NULL) AS slope,
    if(selected AND r IS NOT NULL, 0::DOUBLE, NULL) AS intercept,
    if(selected AND n_rows > 2, sqrt(if(1 - r * r < 1e-14, 0, 1 - r * r) / (n_rows - 2)), NULL) AS std_err,
    if(selected, p, NULL) AS p_value
FROM tests
