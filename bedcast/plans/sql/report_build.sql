{log}, {report}
SELECT occupancy_date, program_id, location_id, loc_info, org_info, prog_info, pred_occupancy_rate_adj,
       fmt, count_of_programs, mean_occupancy_rate, lat, "long"
FROM report
