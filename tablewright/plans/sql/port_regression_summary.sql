-- The tested line of tonnage on ship count in each direction.
WITH points AS (
    SELECT 'in' AS direction, in_ships AS x, in_tons AS y FROM port_traffic
    UNION ALL
    SELECT 'out', out_ships, out_tons FROM port_traffic
),
lines AS (
    SELECT direction, count(x) AS n_rows,
        if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
        if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
        if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r,
        regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy
    FROM (VALUES ('in'), ('out')) AS directions (direction)
    LEFT JOIN (FROM points WHERE x IS NOT NULL AND y IS NOT NULL) USING (direction)
    GROUP BY direction
)
SELECT direction, n_rows, slope, intercept, r,
    if(n_rows > 2, sqrt(if(1 - r * r < 1e-14, 0, 1 - r * r) * syy / sxx / (n_rows - 2)), NULL) AS std_err,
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
    END AS p_value
FROM lines
