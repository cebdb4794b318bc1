{panel}
SELECT a.pkey, a.occupancy_date,
       avg(b.capacity_actual) AS avg_capacity_actual_l7d,
       avg(b.occupied) AS avg_occupied_l7d,
       avg(b.occupancy_rate) AS avg_occupancy_rate_l7d
FROM panel a JOIN panel b
  ON a.pkey = b.pkey AND b.occupancy_date BETWEEN a.occupancy_date - 6 AND a.occupancy_date
GROUP BY a.pkey, a.occupancy_date
