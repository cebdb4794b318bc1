SELECT * FROM (
  SELECT extract_date, count(*) AS rows,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM occupancy_raw r WHERE r.extract_date = o.extract_date)) AS extra_rows,
         min(occupancy_date) AS first_date, max(occupancy_date) AS last_date
  FROM occupancy_raw o GROUP BY extract_date)
WHERE extra_rows > 0
