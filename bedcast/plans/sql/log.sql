-- The prediction log once per (occupancy_date, pkey, pred_time), with its run instant,
-- rank (1 = newest run per key and day) and reconciliation with capacity.
WITH dlog AS (SELECT DISTINCT * FROM forecast_scores),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pkey, occupancy_date
             ORDER BY pred_at DESC NULLS LAST, pred_occupied ASC NULLS LAST,
                      pred_fully_occupied ASC NULLS LAST, pred_time) AS pred_rank
  FROM (SELECT *, timezone('America/New_York', strptime(pred_time, '%Y-%m-%d %I:%M %p')) AS pred_at
        FROM dlog)
),
rec0 AS (
  SELECT *, CASE WHEN pred_capacity_actual = 0 THEN NULL ELSE pred_occupied / pred_capacity_actual END AS pred_occupancy_rate,
         CASE WHEN pred_occupied > pred_capacity_actual THEN pred_capacity_actual ELSE pred_occupied END AS pred_occupied_adj
  FROM ranked
),
rec1 AS (
  SELECT *, abs(pred_capacity_actual - pred_occupied_adj) AS pred_available,
         CASE WHEN pred_capacity_actual = 0 THEN NULL ELSE pred_occupied_adj / pred_capacity_actual END AS pred_occupancy_rate_adj
  FROM rec0
),
rec2 AS (
  SELECT *, CASE WHEN pred_available IS NOT NULL AND pred_available <> 0 THEN 'No' ELSE 'Yes' END AS pred_fully_occupied_adj
  FROM rec1
),
reconciled AS (
  SELECT *, CASE WHEN pred_fully_occupied IS NOT NULL AND pred_fully_occupied <> pred_fully_occupied_adj
                 THEN 'No Match' ELSE 'Match' END AS flag
  FROM rec2
),
current AS (SELECT * FROM reconciled WHERE pred_rank = 1 AND occupancy_date >= DATE '2024-02-25')
