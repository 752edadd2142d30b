-- Two scatter plots as counts on a 50 by 50 grid.
WITH points AS (
    SELECT 1 AS pair_no, male_20 AS x, female_20 AS y FROM footfall WHERE male_20 + female_20 IS NOT NULL
    UNION ALL
    SELECT 2, male_10, female_50 FROM footfall WHERE male_10 + female_50 IS NOT NULL
),
cells AS (
    SELECT pair_no,
        least(50 * (x - min(x) OVER plot) // greatest(max(x) OVER plot - min(x) OVER plot, 1), 49)::INTEGER AS x_cell,
        least(50 * (y - min(y) OVER plot) // greatest(max(y) OVER plot - min(y) OVER plot, 1), 49)::INTEGER AS y_cell
    FROM points
    WINDOW plot AS (PARTITION BY pair_no)
)
SELECT *, count(*) AS n_rows FROM cells GROUP BY ALL
