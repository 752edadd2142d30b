-- Ship counts of the loaded ports smoothed by bins, and their tonnage by regression.
WITH loaded AS (
    SELECT * FROM port_traffic
    QUALIFY count(*) OVER (PARTITION BY port) = 1 AND length(port) <= 20
        AND coalesce(greatest(abs(in_ships), abs(out_ships)), 0) <= 99999
        AND coalesce(greatest(abs(in_tons), abs(out_tons)), 0) <= 9999999999
),
in_line AS (
    SELECT regr_slope(in_tons, in_ships) AS slope, regr_intercept(in_tons, in_ships) AS intercept
    FROM loaded WHERE in_tons IS NOT NULL HAVING count(DISTINCT in_ships) > 1
),
out_line AS (
    SELECT regr_slope(out_tons, out_ships) AS slope, regr_intercept(out_tons, out_ships) AS intercept
    FROM loaded WHERE out_tons IS NOT NULL HAVING count(DISTINCT out_ships) > 1
)
SELECT port,
    in_ships,
    round(avg(in_ships) OVER (PARTITION BY floor(in_ships / 500)))::BIGINT AS in_mean,
    round(median(in_ships) OVER (PARTITION BY floor(in_ships / 500)))::BIGINT AS in_median,
    (floor((in_ships + 250) / 500) * 500)::BIGINT AS in_boundary,
    (SELECT slope * in_ships + intercept FROM in_line) AS in_tons_fitted,
    out_ships,
    round(avg(out_ships) OVER (PARTITION BY floor(out_ships / 500)))::BIGINT AS out_mean,
    round(median(out_ships) OVER (PARTITION BY floor(out_ships / 500)))::BIGINT AS out_median,
    (floor((out_ships + 250) / 500) * 500)::BIGINT AS out_boundary,
    (SELECT slope * out_ships + intercept FROM out_line) AS out_tons_fitted
FROM loaded
