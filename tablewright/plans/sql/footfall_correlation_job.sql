-- The correlation matrices of two pairs of counts.
WITH points AS (
    SELECT 1 AS pair_no, male_20 AS x, female_20 AS y FROM footfall WHERE male_20 + female_20 IS NOT NULL
    UNION ALL
    SELECT 2, male_10, female_50 FROM footfall WHERE male_10 + female_50 IS NOT NULL
),
pairs AS (
    SELECT pair_no, x_name, y_name, count(x) AS n_rows, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r,
        if(min(x) < max(x), 1, NULL) AS r_xx, if(min(y) < max(y), 1, NULL) AS r_yy
    FROM (VALUES (1, 'male_20', 'female_20'), (2, 'male_10', 'female_50')) AS names (pair_no, x_name, y_name)
    LEFT JOIN points USING (pair_no)
    GROUP BY ALL
)
SELECT pair_no, unnest([x_name, x_name, y_name, y_name]) AS column_a,
    unnest([x_name, y_name, x_name, y_name]) AS column_b, n_rows, unnest([r_xx, r, r, r_yy]) AS r
FROM pairs
