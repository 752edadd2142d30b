-- The universities with null for every count of -1.
SELECT * REPLACE (
    nullif(enrolled, -1) AS enrolled, nullif(attending, -1) AS attending,
    nullif(on_leave, -1) AS on_leave, nullif(faculty, -1) AS faculty
)
FROM universities
