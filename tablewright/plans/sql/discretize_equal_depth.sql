-- Sorted enrolment in intervals of thirty.
SELECT rank_no // 30 AS interval_no, min(rank_no) AS first_rank, count(*) AS n_rows,
    min(enrolled) AS low_value, max(enrolled) AS high_value
FROM (SELECT enrolled, row_number() OVER (ORDER BY enrolled) - 1 AS rank_no FROM universities WHERE enrolled >= 0)
GROUP BY interval_no
