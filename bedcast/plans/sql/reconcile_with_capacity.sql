{log}
SELECT pkey, occupancy_date, pred_time, pred_capacity_actual, pred_occupied, pred_fully_occupied,
       pred_occupancy_rate, pred_occupied_adj, pred_available, pred_occupancy_rate_adj,
       pred_fully_occupied_adj, flag
FROM reconciled
