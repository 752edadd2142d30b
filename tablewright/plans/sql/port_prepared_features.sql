-- Ship counts mean-filled, smoothed by bin mean and scaled to the unit range.
WITH filled AS (
    SELECT row_id, port,
        coalesce(in_ships, avg(in_ships) OVER ()) AS arriving, coalesce(out_ships, avg(out_ships) OVER ()) AS leaving
    FROM port_traffic
),
smoothed AS (
    SELECT row_id, port,
        round(avg(arriving) OVER (PARTITION BY floor(arriving / 500)))::BIGINT AS in_smooth,
        round(avg(leaving) OVER (PARTITION BY floor(leaving / 500)))::BIGINT AS out_smooth
    FROM filled
)
SELECT *,
    (in_smooth - min(in_smooth) OVER w) / greatest(max(in_smooth) OVER w - min(in_smooth) OVER w, 1) AS in_scaled,
    (out_smooth - min(out_smooth) OVER w) / greatest(max(out_smooth) OVER w - min(out_smooth) OVER w, 1) AS out_scaled
FROM smoothed
WINDOW w AS ()
