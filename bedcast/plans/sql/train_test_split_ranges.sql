{panel}, {weather_daily}, {training}
SELECT split, min(occupancy_date) AS min_date, max(occupancy_date) AS max_date, count(*) AS rows
FROM training GROUP BY split
