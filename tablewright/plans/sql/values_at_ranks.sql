-- The value at every whole percent of each ratio's sorted values.
WITH ranked AS (
    SELECT column_name, ranked_value, row_number() OVER (PARTITION BY column_name ORDER BY ranked_value) - 1 AS rank_no
    FROM broker_ratios UNPIVOT (
        ranked_value FOR column_name IN (return_on_capital, return_on_equity, equity_ratio, debt_ratio, equity_turnover)
    )
    WHERE isfinite(ranked_value)
),
wanted AS (
    SELECT column_name, pct::INTEGER AS pct, pct * (n - 1) // 100 AS rank_no
    FROM (SELECT column_name, count(*) AS n, unnest(range(101)) AS pct FROM ranked GROUP BY column_name)
)
SELECT column_name, pct, rank_no, ranked_value FROM wanted JOIN ranked USING (column_name, rank_no)
