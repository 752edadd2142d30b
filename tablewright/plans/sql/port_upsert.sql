-- Each port's latest valid row.
SELECT port, row_id, in_ships, in_tons, out_ships, out_tons
FROM port_traffic
WHERE length(port) <= 20
    AND coalesce(greatest(abs(in_ships), abs(out_ships)), 0) <= 99999
    AND coalesce(greatest(abs(in_tons), abs(out_tons)), 0) <= 9999999999
QUALIFY row_id = max(row_id) OVER (PARTITION BY port)
