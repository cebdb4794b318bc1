{features_all},
scored AS (
  SELECT *, round_even(avg_occupied_l7d, 0) AS p, avg_capacity_actual_l7d AS c FROM kept
),
adj AS (
  SELECT *, CASE WHEN p > c THEN c ELSE p END AS a FROM scored
),
rated AS (SELECT *, CASE WHEN c = 0 THEN NULL ELSE a / c END AS rate FROM adj)
SELECT location_id, count(DISTINCT program_id) AS count_of_programs,
       avg(rate) AS mean_occupancy_rate,
       CASE WHEN avg(rate) >= 0.9 THEN 'red' WHEN avg(rate) >= 0.8 THEN 'orange'
            WHEN avg(rate) IS NOT NULL THEN 'green' END AS band
FROM rated GROUP BY location_id
