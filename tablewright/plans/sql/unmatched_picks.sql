-- The picked ids that match no foot traffic row.
SELECT row_id, count(*) AS n_requests
FROM footfall_picks ANTI JOIN footfall USING (row_id)
GROUP BY row_id
