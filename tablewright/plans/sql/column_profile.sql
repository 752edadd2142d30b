-- Counts, sum, range, mean and spread of each foot traffic column.
WITH cells AS (
    SELECT row_id, column_name, x FROM footfall UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS('male_')))
)
SELECT column_name, count(row_id) AS n_rows, count(row_id) - count(x) AS n_null, count(DISTINCT x) AS n_distinct,
    sum(x)::BIGINT AS sum_value, min(x) AS min_value, max(x) AS max_value,
    avg(x) AS mean_value, stddev_pop(x) AS std_value
FROM (SELECT column_name FROM (DESCRIBE footfall) WHERE column_name LIKE '%male%')
LEFT JOIN cells USING (column_name)
GROUP BY column_name
