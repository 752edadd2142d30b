-- Port traffic with each tonnage predicted from its ship count.
SELECT * REPLACE (
    nullif(regr_slope(in_tons, in_ships) OVER (), 'NaN') * in_ships
        + regr_intercept(in_tons, in_ships) OVER () AS in_tons,
    nullif(regr_slope(out_tons, out_ships) OVER (), 'NaN') * out_ships
        + regr_intercept(out_tons, out_ships) OVER () AS out_tons
)
FROM port_traffic
