-- College rows counted by which columns they lack.
WITH gaps AS (
    SELECT [if(isfinite(x), 0, 1) FOR x IN [sc1, sc2, sc3, sc4, sc5, sc6, sc7, sc8, sc9, sc10, sc11, sc12, tc]] AS flags
    FROM college_indicators
)
SELECT array_to_string(flags, '') AS gap_pattern, list_sum(flags)::INTEGER AS n_missing,
    count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS row_share
FROM gaps
GROUP BY flags
