{panel}
SELECT program_id, occupancy_date, pkey, location_name, capacity_actual, occupied, occupancy_rate
FROM panel WHERE program_id = (SELECT min(program_id) FROM panel)
