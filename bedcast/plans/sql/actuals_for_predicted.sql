{panel}
SELECT program_id, occupancy_date, pkey, occupied FROM panel
WHERE occupancy_date >= DATE '2023-11-01' AND program_id IN (SELECT program_id FROM forecast_scores)
