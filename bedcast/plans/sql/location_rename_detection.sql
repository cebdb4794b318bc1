WITH f AS (SELECT location_id, location_name, min(occupancy_date) AS first_date
           FROM occupancy_raw WHERE location_name IS NOT NULL GROUP BY 1, 2)
SELECT location_id, list(location_name ORDER BY first_date, location_name) AS names,
       list(first_date ORDER BY first_date, location_name) AS first_dates
FROM f GROUP BY location_id HAVING count(*) > 1
