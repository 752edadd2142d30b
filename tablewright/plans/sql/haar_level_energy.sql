-- Each pollutant's energy per Haar level.
WITH RECURSIVE signals AS (
    SELECT pollutant, list(v ORDER BY row_id) AS x
    FROM air_readings UNPIVOT (v FOR pollutant IN (so2, no2, co, o3, pm10))
    WHERE isfinite(v)
    GROUP BY pollutant
),
levels AS (
    SELECT pollutant, 0 AS level_no, x, []::DOUBLE[] AS details FROM signals
    UNION ALL
    SELECT pollutant, level_no + 1,
        list((a + b) / sqrt(2) ORDER BY place), list((a - b) / sqrt(2) ORDER BY place)
    FROM (
        SELECT pollutant, level_no, unnest(range((len(x) + 1) // 2)) AS place,
            unnest(x[1:len(x):2]) AS a, unnest(list_append(x, x[1])[2:len(x) + 1:2]) AS b
        FROM levels
        WHERE level_no < 12
    )
    GROUP BY ALL
),
coefficients AS (
    SELECT pollutant, 'detail' AS kind, level_no, unnest(range(len(details))) AS idx, unnest(details) AS coefficient
    FROM levels
    UNION ALL
    SELECT pollutant, 'approximation', level_no, unnest(range(len(x))), unnest(x) FROM levels WHERE level_no = 12
),
energies AS (
    SELECT pollutant, kind, level_no, count(*) AS n_coefficients, sum(coefficient ** 2) AS energy
    FROM coefficients
    GROUP BY ALL
)
SELECT *, energy / nullif(sum(energy) OVER (PARTITION BY pollutant), 0) AS energy_share FROM energies
