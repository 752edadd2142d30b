WITH fitting AS (
    SELECT *, coalesce(listed_year = (SELECT max(listed_year) FROM firms), false) AS is_latest
    FROM firms
    WHERE coalesce(length(city), 0) <= 10 AND coalesce(length(designation), 0) <= 20
),
staged AS (SELECT unnest(['appended', CASE WHEN is_latest THEN 'reloaded' ELSE 'history' END]) AS stage, * FROM fitting)
SELECT stage, city, count(*) AS n_rows, count(DISTINCT firm_name) AS n_firms, max(listed_year) AS last_year
FROM staged
GROUP BY stage, city
