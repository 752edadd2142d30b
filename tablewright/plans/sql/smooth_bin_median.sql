-- Ship counts beside the medians of their bins.
SELECT row_id, port,
    in_ships, round(median(in_ships) OVER (PARTITION BY floor(in_ships / 500)))::BIGINT AS in_smooth,
    out_ships, round(median(out_ships) OVER (PARTITION BY floor(out_ships / 500)))::BIGINT AS out_smooth
FROM port_traffic
