{features_all_weather}
SELECT f.pkey, f.occupancy_date, f.location_name, f.organization_name, f.program_name,
       f.avg_occupied_l7d, g.temp_min, g.temp_max, g.temp_avg
FROM features f LEFT JOIN gap_fill g ON g.date = f.occupancy_date
