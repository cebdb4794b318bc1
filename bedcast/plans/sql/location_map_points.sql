{log}, {report},
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY occupancy_date DESC, program_id DESC) AS n
    FROM report WHERE lat IS NOT NULL AND "long" IS NOT NULL)
  WHERE n = 1
)
SELECT location_id, lat, "long", location_name, count_of_programs, mean_occupancy_rate,
       CASE WHEN mean_occupancy_rate >= 0.9 THEN 'red' WHEN mean_occupancy_rate >= 0.8 THEN 'orange'
            WHEN mean_occupancy_rate IS NOT NULL THEN 'green' END AS color,
       concat('<b>', coalesce(location_name, 'NA'), '</b><br/>',
              'Location ID: ', CAST(location_id AS VARCHAR), '<br/>',
              'Address: ', concat_ws(', ',
                 regexp_replace(location_address, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
                 regexp_replace(location_city, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), '<br/>',
              'Programs: ', CAST(count_of_programs AS VARCHAR), '<br/>',
              'Mean occupancy: ',
              coalesce(CASE WHEN mean_occupancy_rate IS NOT NULL
                            THEN printf('%.2f%%', round_even(mean_occupancy_rate * 100 / 0.02, 0) * 0.02) END,
                       'NA')) AS popup
FROM latest
