-- The correlation of every ordered pair of counts, on its complete rows.
WITH names AS (SELECT column_name FROM (DESCRIBE footfall) WHERE column_name LIKE '%male%'),
pairs AS (SELECT column_name AS column_a, unnest((SELECT list(column_name) FROM names)) AS column_b FROM names),
cells AS (SELECT row_id, name, x FROM footfall UNPIVOT (x FOR name IN (COLUMNS('male_')))),
found AS (
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS n_rows,
        if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS r
    FROM cells AS a JOIN cells AS b USING (row_id)
    GROUP BY ALL
)
SELECT column_a, column_b, coalesce(n_rows, 0) AS n_rows, r FROM pairs LEFT JOIN found USING (column_a, column_b)
