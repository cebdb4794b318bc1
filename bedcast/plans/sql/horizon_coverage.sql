{log}
SELECT pkey, count(DISTINCT occupancy_date) AS days, min(occupancy_date) AS first_date,
       max(occupancy_date) AS last_date
FROM current GROUP BY pkey
