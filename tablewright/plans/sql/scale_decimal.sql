-- Port traffic with every measure divided by a power of ten.
SELECT row_id, port,
    in_ships / pow(10, length((max(abs(in_ships)) OVER ())::VARCHAR)) AS in_ships,
    in_tons / pow(10, length((max(abs(in_tons)) OVER ())::VARCHAR)) AS in_tons,
    out_ships / pow(10, length((max(abs(out_ships)) OVER ())::VARCHAR)) AS out_ships,
    out_tons / pow(10, length((max(abs(out_tons)) OVER ())::VARCHAR)) AS out_tons
FROM port_traffic
