{log}, {panel_body},
errors AS (
  SELECT r.program_id, r.occupancy_date - CAST(substr(r.pred_time, 1, 10) AS DATE) AS lead_days,
         list(p.occupied - r.pred_occupied ORDER BY p.occupied - r.pred_occupied) AS e
  FROM dlog r JOIN panel p ON p.program_id = r.program_id AND p.occupancy_date = r.occupancy_date
  WHERE r.occupancy_date < DATE '2024-02-25' AND p.occupied IS NOT NULL AND r.pred_occupied IS NOT NULL
  GROUP BY 1, 2
),
c AS (SELECT *, occupancy_date - CAST(substr(pred_time, 1, 10) AS DATE) AS lead_days FROM current)
SELECT c.pkey, c.occupancy_date, c.program_id, CAST(c.lead_days AS INTEGER) AS lead_days, c.pred_occupied,
       coalesce(len(e), 0) AS errors,
       CASE WHEN len(e) >= 9 THEN c.pred_occupied + e[(len(e) + 1) // 10] END AS low,
       CASE WHEN len(e) >= 9 THEN c.pred_occupied + e[len(e) + 1 - (len(e) + 1) // 10] END AS high
FROM c LEFT JOIN errors USING (program_id, lead_days)
