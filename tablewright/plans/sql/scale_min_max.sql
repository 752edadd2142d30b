-- Port traffic with every measure scaled to the range from 0 to 1.
SELECT row_id, port,
    (in_ships - min(in_ships) OVER ())
        / greatest(max(in_ships) OVER () - min(in_ships) OVER (), 1) AS in_ships,
    (in_tons - min(in_tons) OVER ())
        / greatest(max(in_tons) OVER () - min(in_tons) OVER (), 1) AS in_tons,
    (out_ships - min(out_ships) OVER ())
        / greatest(max(out_ships) OVER () - min(out_ships) OVER (), 1) AS out_ships,
    (out_tons - min(out_tons) OVER ())
        / greatest(max(out_tons) OVER () - min(out_tons) OVER (), 1) AS out_tons
FROM port_traffic
