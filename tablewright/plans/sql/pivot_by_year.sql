-- Each brokerage's least debt ratio in each recent year.
SELECT broker_name, count(*) AS n_rows,
    min(debt_ratio) FILTER (fiscal_year = 2020 AND isfinite(debt_ratio)) AS debt_2020,
    min(debt_ratio) FILTER (fiscal_year = 2021 AND isfinite(debt_ratio)) AS debt_2021,
    min(debt_ratio) FILTER (fiscal_year = 2022 AND isfinite(debt_ratio)) AS debt_2022,
    min(debt_ratio) FILTER (fiscal_year = 2023 AND isfinite(debt_ratio)) AS debt_2023,
    min(debt_ratio) FILTER (fiscal_year = 2024 AND isfinite(debt_ratio)) AS debt_2024
FROM broker_ratios
GROUP BY broker_name
