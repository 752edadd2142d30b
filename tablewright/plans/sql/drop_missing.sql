-- The spring tests with nothing missing.
SELECT * FROM spring_tests WHERE COLUMNS(*) IS NOT NULL AND isfinite(bacteria) AND isfinite(nitrate)
