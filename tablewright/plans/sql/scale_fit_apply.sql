-- All flowers as z-scores under the statistics of the labelled ones.
WITH cells AS (
    SELECT row_id, species IS NOT NULL AS is_train, measure, if(isfinite(v), v, NULL) AS x
    FROM flowers UNPIVOT INCLUDE NULLS (v FOR measure IN (sepal_length, sepal_width, petal_length, petal_width))
),
fitted AS (
    SELECT measure, avg(x) AS mean, if(min(x) < max(x), stddev_pop(x), 1) AS std
    FROM cells
    WHERE is_train
    GROUP BY measure
)
SELECT row_id, is_train,
    max((x - mean) / std) FILTER (measure = 'sepal_length') AS sepal_length,
    max((x - mean) / std) FILTER (measure = 'sepal_width') AS sepal_width,
    max((x - mean) / std) FILTER (measure = 'petal_length') AS petal_length,
    max((x - mean) / std) FILTER (measure = 'petal_width') AS petal_width
FROM cells LEFT JOIN fitted USING (measure)
GROUP BY row_id, is_train
