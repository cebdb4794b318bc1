-- The report: current predictions with labels, colours, location statistics and coordinates.
geo_addr AS (
  SELECT location_id,
         lower(concat_ws(', ',
           regexp_replace(location_address, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
           regexp_replace(location_city, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
           regexp_replace(location_province, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
           regexp_replace(location_postal_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) AS a
  FROM (SELECT *, row_number() OVER (PARTITION BY location_id
                   ORDER BY pred_at DESC NULLS LAST, occupancy_date DESC, pkey) AS n
        FROM ranked) WHERE n = 1
),
geo AS (
  SELECT location_id, lat, "long" FROM (
    SELECT a.location_id, g.lat, g."long",
           row_number() OVER (PARTITION BY a.location_id ORDER BY g.score DESC NULLS LAST, g.geo_id) AS n
    FROM geo_addr a JOIN address_gazetteer g
      ON lower(regexp_replace(g.address, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) = a.a)
  WHERE n = 1
),
stats AS (
  SELECT location_id, count(DISTINCT program_id) AS count_of_programs,
         avg(pred_occupancy_rate_adj) AS mean_occupancy_rate
  FROM current GROUP BY location_id
),
report AS (
  SELECT c.*,
         concat(coalesce(CAST(c.location_id AS VARCHAR), 'NA'), ' :  ', coalesce(c.location_name, 'NA')) AS loc_info,
         concat(coalesce(CAST(c.organization_id AS VARCHAR), 'NA'), ' :  ', coalesce(c.organization_name, 'NA')) AS org_info,
         concat(coalesce(CAST(c.program_id AS VARCHAR), 'NA'), ' :  ', coalesce(c.program_name, 'NA')) AS prog_info,
         CASE WHEN c.pred_occupancy_rate_adj <= 0.80 THEN 'green'
              WHEN c.pred_occupancy_rate_adj <= 0.90 THEN 'orange' ELSE 'red' END AS fmt,
         s.count_of_programs, s.mean_occupancy_rate, g.lat, g."long"
  FROM current c LEFT JOIN stats s ON s.location_id = c.location_id
  LEFT JOIN geo g ON g.location_id = c.location_id
),
report_rows AS (
  SELECT occupancy_date, location_id, program_id, shelter_id, sector, overnight_service_type,
         CASE WHEN contains(capacity_type, 'Bed') THEN 'Bed' ELSE 'Room' END AS capacity_type,
         pred_capacity_actual, pred_occupied_adj AS pred_occupied, pred_available,
         pred_fully_occupied_adj AS pred_fully_occupied, pred_occupancy_rate_adj AS pred_occupancy_rate, fmt
  FROM report WHERE occupancy_date BETWEEN DATE '2024-02-25' AND DATE '2024-02-29'
)
