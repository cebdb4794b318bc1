WITH d AS (
  SELECT DISTINCT *, CASE WHEN capacity_type = 'Bed Based Capacity' THEN occupied_beds ELSE occupied_rooms END AS occ
  FROM occupancy_raw)
SELECT program_id, occupancy_date, count(*) AS versions, min(extract_date) AS first_extract,
       max(extract_date) AS last_extract,
       arg_min_null(occ, (extract_date, -_id)) AS first_occupied,
       arg_max_null(occ, (extract_date, _id)) AS last_occupied
FROM d GROUP BY 1, 2 HAVING count(*) > 1
