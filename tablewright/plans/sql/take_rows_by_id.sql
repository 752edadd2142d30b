-- The foot traffic row of every pick.
SELECT row_id, reason, site_id, COLUMNS('male_')
FROM footfall_picks JOIN footfall USING (row_id)
