-- The four port measures under min-max, z-score and decimal scaling.
WITH cells AS (
    SELECT * FROM port_traffic UNPIVOT INCLUDE NULLS (x FOR measure IN (in_ships, in_tons, out_ships, out_tons))
),
scaled AS (
    SELECT row_id, port, measure,
        (x - min(x) OVER w) / greatest(max(x) OVER w - min(x) OVER w, 1) AS min_max,
        (x - avg(x) OVER w) / if(max(x) OVER w > min(x) OVER w, stddev_pop(x) OVER w, 1) AS z_score,
        x / pow(10, length((max(abs(x)) OVER w)::VARCHAR)) AS "decimal"
    FROM cells
    WINDOW w AS (PARTITION BY measure)
)
SELECT technique, row_id, port,
    max(x) FILTER (measure = 'in_ships') AS in_ships, max(x) FILTER (measure = 'in_tons') AS in_tons,
    max(x) FILTER (measure = 'out_ships') AS out_ships, max(x) FILTER (measure = 'out_tons') AS out_tons
FROM scaled UNPIVOT INCLUDE NULLS (x FOR technique IN (min_max, z_score, "decimal"))
GROUP BY ALL
