{log}, {panel_body}
SELECT CAST(r.occupancy_date - CAST(substr(r.pred_time, 1, 10) AS DATE) AS INTEGER) AS lead_days,
       count(*) AS rows, avg(abs(r.pred_occupied - p.occupied)) AS mae,
       sqrt(avg((r.pred_occupied - p.occupied) ^ 2)) AS rmse,
       avg(r.pred_occupied - p.occupied) AS bias,
       avg(abs(r.occupied - p.occupied)) AS baseline_mae
FROM dlog r JOIN panel p ON p.program_id = r.program_id AND p.occupancy_date = r.occupancy_date
WHERE r.pred_occupied IS NOT NULL AND p.occupied IS NOT NULL
GROUP BY 1
