-- Twelve Haar levels of each station's fine-dust series, level by level.
WITH RECURSIVE signals AS (
    SELECT station_id, list(pm10 ORDER BY measured_at, row_id) AS x
    FROM air_readings
    WHERE station_id IS NOT NULL AND measured_at IS NOT NULL AND isfinite(pm10)
    GROUP BY station_id
),
levels AS (
    SELECT station_id, 0 AS level_no, x, []::DOUBLE[] AS details FROM signals
    UNION ALL
    SELECT station_id, level_no + 1,
        list((a + b) / sqrt(2) ORDER BY place), list((a - b) / sqrt(2) ORDER BY place)
    FROM (
        SELECT station_id, level_no, unnest(range((len(x) + 1) // 2)) AS place,
            unnest(x[1:len(x):2]) AS a, unnest(list_append(x, x[1])[2:len(x) + 1:2]) AS b
        FROM levels
        WHERE level_no < 12
    )
    GROUP BY ALL
),
coefficients AS (
    SELECT station_id, 'detail' AS kind, level_no, unnest(range(len(details))) AS idx, unnest(details) AS coefficient
    FROM levels
    UNION ALL
    SELECT station_id, 'approximation', level_no, unnest(range(len(x))), unnest(x) FROM levels WHERE level_no = 12
)
SELECT * FROM coefficients
