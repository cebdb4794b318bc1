{log}, {panel_body}
SELECT r.pkey, r.occupancy_date, r.pred_time, CAST(r.pred_rank AS INTEGER) AS pred_rank,
       r.pred_occupied, p.occupied
FROM ranked r LEFT JOIN panel p ON p.program_id = r.program_id AND p.occupancy_date = r.occupancy_date
WHERE r.occupancy_date >= DATE '2023-11-01'
