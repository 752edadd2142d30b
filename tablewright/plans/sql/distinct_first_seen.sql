-- Spring names in order of first appearance.
SELECT spring_name, min(row_id) AS first_row_id, row_number() OVER (ORDER BY min(row_id)) - 1 AS seen_no
FROM spring_tests
GROUP BY spring_name
