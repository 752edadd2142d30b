-- Ship counts beside the means of their bins.
SELECT row_id, port,
    in_ships, round(avg(in_ships) OVER (PARTITION BY floor(in_ships / 500)))::BIGINT AS in_smooth,
    out_ships, round(avg(out_ships) OVER (PARTITION BY floor(out_ships / 500)))::BIGINT AS out_smooth
FROM port_traffic
