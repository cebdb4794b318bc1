{panel}
SELECT month, capacity_kind, organization_id, funded, in_service, occupied,
       in_service / nullif(funded, 0) AS in_service_share, occupied / nullif(funded, 0) AS used_share
FROM (
  SELECT CAST(date_trunc('month', occupancy_date) AS DATE) AS month, kind AS capacity_kind, organization_id,
         sum(CASE kind WHEN 'Bed' THEN capacity_funding_bed ELSE capacity_funding_room END) AS funded,
         sum(CASE kind WHEN 'Bed' THEN capacity_actual_bed ELSE capacity_actual_room END) AS in_service,
         sum(CASE kind WHEN 'Bed' THEN occupied_beds ELSE occupied_rooms END) AS occupied
  FROM (SELECT *, CASE WHEN capacity_type = 'Bed Based Capacity' THEN 'Bed' ELSE 'Room' END AS kind FROM latest)
  GROUP BY GROUPING SETS ((1, 2, 3), (1, 2)))
