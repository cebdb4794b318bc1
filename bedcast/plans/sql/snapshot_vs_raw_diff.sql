{panel}, {snapshot},
sd AS (
  SELECT DISTINCT program_id, occupancy_date,
         CASE WHEN capacity_type = 'Bed Based Capacity' THEN occupied_beds ELSE occupied_rooms END AS so,
         CASE WHEN capacity_type = 'Bed Based Capacity' THEN capacity_actual_bed ELSE capacity_actual_room END AS sc
  FROM snap WHERE occupancy_date IS NOT NULL)
SELECT p.program_id, p.occupancy_date, p.occupied AS raw_occupied, sd.so AS snapshot_occupied,
       p.capacity_actual AS raw_capacity, sd.sc AS snapshot_capacity
FROM sd JOIN panel p ON p.program_id = sd.program_id AND p.occupancy_date = sd.occupancy_date
WHERE p.occupied IS DISTINCT FROM sd.so OR p.capacity_actual IS DISTINCT FROM sd.sc
