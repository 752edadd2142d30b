-- Mean-filled spring tests with a listed serial number.
WITH tests AS (
    SELECT *, if(isfinite(bacteria), bacteria, NULL) AS b, if(isfinite(nitrate), nitrate, NULL) AS n
    FROM spring_tests
)
SELECT row_id, serial_no, spring_name,
    coalesce(b, avg(b) OVER ()) AS bacteria, coalesce(n, avg(n) OVER ()) AS nitrate, b IS NULL OR n IS NULL AS had_gap
FROM tests
QUALIFY serial_no IN (4, 17, 20)
