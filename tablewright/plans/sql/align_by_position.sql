-- School names beside employment rates, by row position.
SELECT row_no, u.row_id AS university_row_id, school_name, c.row_id AS indicator_row_id,
    if(isfinite(tc), tc, NULL) AS tc
FROM (SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS row_no FROM universities) AS u
FULL JOIN (SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS row_no FROM college_indicators) AS c USING (row_no)
