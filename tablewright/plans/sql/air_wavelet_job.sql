-- Twelve Haar levels of the mean-filled, stacked pollutants, level by level.
WITH RECURSIVE filled AS (
    SELECT list_position(['so2', 'no2', 'co', 'o3', 'pm10'], pollutant) AS column_no, row_id,
        if(isfinite(v), v, coalesce(avg(v) FILTER (isfinite(v)) OVER (PARTITION BY pollutant), 0)) AS v
    FROM air_readings UNPIVOT INCLUDE NULLS (v FOR pollutant IN (so2, no2, co, o3, pm10))
),
signals AS (SELECT list(v ORDER BY column_no, row_id) AS x FROM filled HAVING count(*) > 0),
levels AS (
    SELECT 0 AS level_no, x, []::DOUBLE[] AS details FROM signals
    UNION ALL
    SELECT level_no + 1,
        list((a + b) / sqrt(2) ORDER BY place), list((a - b) / sqrt(2) ORDER BY place)
    FROM (
        SELECT level_no, unnest(range((len(x) + 1) // 2)) AS place,
            unnest(x[1:len(x):2]) AS a, unnest(list_append(x, x[1])[2:len(x) + 1:2]) AS b
        FROM levels
        WHERE level_no < 12
    )
    GROUP BY ALL
),
coefficients AS (
    SELECT 'detail' AS kind, level_no, unnest(range(len(details))) AS idx, unnest(details) AS coefficient
    FROM levels
    UNION ALL
    SELECT 'approximation', level_no, unnest(range(len(x))), unnest(x) FROM levels WHERE level_no = 12
)
SELECT * FROM coefficients
