-- The clean program x day panel: latest version per (program_id, occupancy_date),
-- dense-rank ids of five text dimensions, nine-part key and the cohort flag.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY program_id, occupancy_date
                                 ORDER BY extract_date DESC, _id DESC) AS rn
    FROM occupancy_raw) WHERE rn = 1
),
dims AS (
  SELECT 'sector' AS dimension, value, dense_rank() OVER (ORDER BY value) AS id
    FROM (SELECT DISTINCT sector AS value FROM occupancy_raw WHERE sector IS NOT NULL)
  UNION ALL
  SELECT 'program_model', value, dense_rank() OVER (ORDER BY value)
    FROM (SELECT DISTINCT program_model AS value FROM occupancy_raw WHERE program_model IS NOT NULL)
  UNION ALL
  SELECT 'overnight_service_type', value, dense_rank() OVER (ORDER BY value)
    FROM (SELECT DISTINCT overnight_service_type AS value FROM occupancy_raw
          WHERE overnight_service_type IS NOT NULL)
  UNION ALL
  SELECT 'program_area', value, dense_rank() OVER (ORDER BY value)
    FROM (SELECT DISTINCT program_area AS value FROM occupancy_raw WHERE program_area IS NOT NULL)
  UNION ALL
  SELECT 'capacity_type', value, dense_rank() OVER (ORDER BY value)
    FROM (SELECT DISTINCT capacity_type AS value FROM occupancy_raw WHERE capacity_type IS NOT NULL)
),
keyed AS (
  SELECT l.*,
         CAST(s.id AS BIGINT) AS sector_id, CAST(m.id AS BIGINT) AS program_model_id,
         CAST(o.id AS BIGINT) AS overnight_service_type_id, CAST(a.id AS BIGINT) AS program_area_id,
         CAST(c.id AS BIGINT) AS capacity_type_id
  FROM latest l
  LEFT JOIN dims s ON s.dimension = 'sector' AND s.value = l.sector
  LEFT JOIN dims m ON m.dimension = 'program_model' AND m.value = l.program_model
  LEFT JOIN dims o ON o.dimension = 'overnight_service_type' AND o.value = l.overnight_service_type
  LEFT JOIN dims a ON a.dimension = 'program_area' AND a.value = l.program_area
  LEFT JOIN dims c ON c.dimension = 'capacity_type' AND c.value = l.capacity_type
),
p0 AS (
  SELECT occupancy_date, organization_id, shelter_id, location_id, program_id, sector_id,
         program_model_id, overnight_service_type_id, program_area_id, capacity_type_id,
         concat_ws('-', organization_id, shelter_id, location_id, program_id, sector_id,
                   program_model_id, overnight_service_type_id, program_area_id,
                   capacity_type_id) AS pkey,
         organization_name, location_name, program_name,
         regexp_replace(location_address, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS location_address,
         regexp_replace(location_city, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS location_city,
         location_province, location_postal_code, sector, program_model,
         overnight_service_type, program_area, capacity_type,
         CASE WHEN capacity_type = 'Bed Based Capacity' THEN occupied_beds ELSE occupied_rooms END AS occupied,
         CASE WHEN capacity_type = 'Bed Based Capacity' THEN capacity_actual_bed ELSE capacity_actual_room END AS capacity_actual,
         CASE WHEN capacity_type = 'Bed Based Capacity' THEN occupancy_rate_beds ELSE occupancy_rate_rooms END AS occupancy_rate
  FROM keyed
),
flags AS (
  SELECT program_id,
         CASE WHEN count(DISTINCT pkey) = 1 AND count(DISTINCT location_name) <= 1 THEN 1 ELSE 0 END AS model_cohort_adj
  FROM p0 GROUP BY program_id
),
panel AS (
  SELECT p0.*, CAST(f.model_cohort_adj AS INTEGER) AS model_cohort_adj
  FROM p0 JOIN flags f USING (program_id)
)
