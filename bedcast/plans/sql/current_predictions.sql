{log}
SELECT occupancy_date, pkey, organization_id, organization_name, location_id, location_name,
       program_id, program_name, shelter_id, sector, overnight_service_type, capacity_type,
       pred_capacity_actual, pred_occupied_adj, pred_available, pred_occupancy_rate_adj,
       pred_fully_occupied_adj, flag, pred_time
FROM current
