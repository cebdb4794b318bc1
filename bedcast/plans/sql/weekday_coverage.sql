SELECT strftime(occupancy_date, '%a') AS weekday, count(DISTINCT occupancy_date) AS dates
FROM occupancy_raw WHERE occupancy_date >= DATE '2023-11-01' GROUP BY 1
