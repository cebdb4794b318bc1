WITH r AS (
  SELECT DISTINCT *, CASE capacity_type WHEN 'Bed Based Capacity' THEN 'bed' WHEN 'Room Based Capacity' THEN 'room' END AS kind
  FROM occupancy_raw
),
v AS (
  SELECT *, CASE kind WHEN 'bed' THEN capacity_actual_bed WHEN 'room' THEN capacity_actual_room END AS cap,
         CASE kind WHEN 'bed' THEN occupied_beds WHEN 'room' THEN occupied_rooms END AS occ,
         CASE kind WHEN 'bed' THEN occupancy_rate_beds WHEN 'room' THEN occupancy_rate_rooms END AS rate
  FROM r
),
f AS (
  SELECT *, list_filter([CASE WHEN kind IS NULL THEN 'capacity_type' END,
                         CASE WHEN kind IS NOT NULL AND (cap IS NULL OR occ IS NULL) THEN 'missing_count' END,
                         CASE WHEN occ > cap THEN 'over_capacity' END,
                         CASE WHEN cap > 0 AND occ IS NOT NULL AND (rate IS NULL OR abs(rate - 100 * occ / cap) > 0.01)
                              THEN 'rate_mismatch' END], lambda x: x IS NOT NULL) AS reasons
  FROM v
)
SELECT _id, occupancy_date, extract_date, program_id, reasons FROM f WHERE len(reasons) > 0
