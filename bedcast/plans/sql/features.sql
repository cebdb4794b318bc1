{panel},
win AS (SELECT * FROM panel WHERE occupancy_date BETWEEN DATE '2024-02-14' AND DATE '2024-02-20' {org_filter}),
grp AS (
  SELECT pkey, organization_name, location_name, program_name,
         avg(capacity_actual) AS avg_capacity_actual_l7d, avg(occupied) AS avg_occupied_l7d,
         avg(occupancy_rate) AS avg_occupancy_rate_l7d,
         arg_max(struct_pack(organization_id, shelter_id, location_id, program_id, sector_id,
                             program_model_id, overnight_service_type_id, program_area_id,
                             capacity_type_id, sector, overnight_service_type, capacity_type),
                 occupancy_date) AS l
  FROM win GROUP BY pkey, organization_name, location_name, program_name
),
features AS (
  SELECT CAST(d.occupancy_date AS DATE) AS occupancy_date, pkey, l.organization_id, l.shelter_id,
         l.location_id, l.program_id, l.sector_id, l.program_model_id,
         l.overnight_service_type_id, l.program_area_id, l.capacity_type_id,
         organization_name, location_name, program_name, l.sector, l.overnight_service_type,
         l.capacity_type, avg_capacity_actual_l7d, avg_occupied_l7d, avg_occupancy_rate_l7d
  FROM grp CROSS JOIN (SELECT unnest(generate_series(DATE '2024-02-21', DATE '2024-02-25', INTERVAL 1 DAY)) AS occupancy_date) d
),
counted AS (SELECT *, count(*) OVER (PARTITION BY pkey) AS n FROM (SELECT DISTINCT * FROM features)),
kept AS (SELECT * EXCLUDE (n) FROM counted WHERE n <= 5)
