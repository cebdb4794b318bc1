training AS (
  SELECT p.occupancy_date, p.organization_id, p.shelter_id, p.location_id, p.program_id, p.sector_id,
         p.program_model_id, p.overnight_service_type_id, p.program_area_id, p.capacity_type_id,
         p.occupied, p.capacity_actual,
         CASE WHEN p.occupancy_rate = 100 THEN 'Yes' WHEN p.occupancy_rate IS NOT NULL THEN 'No' END AS occupancy_rate,
         w.temp_min, w.temp_max, w.temp_avg,
         CASE WHEN p.occupancy_date <= DATE '2023-06-30' THEN 'train' ELSE 'test' END AS split
  FROM panel p LEFT JOIN weather_day w ON w.date = p.occupancy_date
  WHERE p.organization_id IN (1, 15, 6) AND p.model_cohort_adj = 1
    AND p.occupancy_date BETWEEN DATE '2022-10-01' AND DATE '2023-09-30'
)
