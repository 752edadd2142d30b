-- The debt ratio beside the exact median of its bin.
WITH medians AS (
    SELECT *, median(debt_ratio) OVER (PARTITION BY floor(debt_ratio / 500)) AS bin_median
    FROM (SELECT row_id, if(isfinite(debt_ratio), debt_ratio, NULL) AS debt_ratio FROM broker_ratios)
)
SELECT *, round(bin_median) AS smoothed FROM medians
