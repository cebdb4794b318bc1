{log}, {report}
SELECT capacity_type AS capacity_kind, sum(pred_capacity_actual) AS total_capacity,
       sum(pred_occupied) AS total_occupied,
       sum(pred_occupied) / nullif(sum(pred_capacity_actual), 0) AS occupancy_rate
FROM report_rows GROUP BY 1
