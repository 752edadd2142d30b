-- The spring tests with a zero in every gap.
SELECT row_id, coalesce(serial_no, 0) AS serial_no,
    coalesce(spring_name, '0') AS spring_name, coalesce(verdict, '0') AS verdict,
    if(isfinite(bacteria), bacteria, 0) AS bacteria, if(isfinite(nitrate), nitrate, 0) AS nitrate
FROM spring_tests
