{log}, {report}
SELECT occupancy_date, location_id, program_id, shelter_id, sector, overnight_service_type, capacity_type,
       pred_capacity_actual, pred_occupied, pred_available, pred_fully_occupied,
       CASE WHEN pred_occupancy_rate IS NOT NULL
            THEN printf('%.2f%%', round_even(pred_occupancy_rate * 100 / 0.02, 0) * 0.02) END AS pred_occupancy_rate,
       fmt
FROM report_rows
