-- Ship counts beside the nearer edges of their bins.
SELECT row_id, port,
    in_ships, (floor((in_ships + 250) / 500) * 500)::BIGINT AS in_smooth,
    out_ships, (floor((out_ships + 250) / 500) * 500)::BIGINT AS out_smooth
FROM port_traffic
