-- Port traffic with every measure as a z-score.
SELECT row_id, port,
    (in_ships - avg(in_ships) OVER ()) / coalesce(nullif(stddev_pop(in_ships) OVER (), 0), 1) AS in_ships,
    (in_tons - avg(in_tons) OVER ()) / coalesce(nullif(stddev_pop(in_tons) OVER (), 0), 1) AS in_tons,
    (out_ships - avg(out_ships) OVER ()) / coalesce(nullif(stddev_pop(out_ships) OVER (), 0), 1) AS out_ships,
    (out_tons - avg(out_tons) OVER ()) / coalesce(nullif(stddev_pop(out_tons) OVER (), 0), 1) AS out_tons
FROM port_traffic
