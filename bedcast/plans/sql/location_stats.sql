{log}
SELECT location_id, count(DISTINCT program_id) AS count_of_programs,
       avg(pred_occupancy_rate_adj) AS mean_occupancy_rate
FROM current GROUP BY location_id
