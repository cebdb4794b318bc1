SELECT organization_id, organization_name, count(DISTINCT location_id) AS n
FROM occupancy_raw WHERE occupancy_date >= DATE '2022-10-01' GROUP BY 1, 2
