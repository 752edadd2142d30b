-- Each province's filled indicators ranked, with the lines of the six strongest.
WITH points AS (
    SELECT province, feature, if(isfinite(v), v, NULL) AS x, if(isfinite(tc), tc, NULL) AS y
    FROM college_indicators UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS('^sc')))
    WHERE province IS NOT NULL
),
filled AS (
    SELECT *, coalesce(x, avg(x) OVER w) AS filled_x, coalesce(y, avg(y) OVER w) AS filled_y
    FROM points
    WINDOW w AS (PARTITION BY province, feature)
),
lines AS (
    SELECT province, feature, count(*) AS n_rows,
        if(min(x) < max(x) AND min(y) < max(y), corr(filled_x, filled_y), NULL) AS r,
        regr_slope(filled_y, filled_x) AS b, regr_intercept(filled_y, filled_x) AS a
    FROM filled
    GROUP BY province, feature
)
SELECT province, feature, n_rows, r, (row_number() OVER strength)::INTEGER AS rank_no,
    rank_no <= 6 AND r IS NOT NULL AS selected, if(selected, b, NULL) AS slope, if(selected, a, NULL) AS intercept
FROM lines
WINDOW strength AS (PARTITION BY province ORDER BY round(abs(r), 9) DESC NULLS LAST, feature[3:]::INTEGER)
