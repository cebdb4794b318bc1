{panel}
SELECT program_id, occupancy_date, previous_capacity, capacity_actual FROM (
  SELECT program_id, occupancy_date, capacity_actual,
         lag(capacity_actual) OVER (PARTITION BY program_id ORDER BY occupancy_date) AS previous_capacity,
         row_number() OVER (PARTITION BY program_id ORDER BY occupancy_date) AS n
  FROM panel)
WHERE n > 1 AND previous_capacity IS DISTINCT FROM capacity_actual
