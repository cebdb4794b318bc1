{log}
SELECT pred_time, min(pred_at) AS run_at, count(*) AS rows,
       count(*) FILTER (WHERE flag = 'No Match') AS no_match,
       count(*) FILTER (WHERE flag = 'No Match') / count(*) AS share
FROM reconciled GROUP BY pred_time
