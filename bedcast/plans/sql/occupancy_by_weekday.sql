{panel}
SELECT CAST(dayofweek(occupancy_date) + 1 AS INTEGER) AS weekday, sector,
       count(occupancy_rate) AS rows, avg(occupancy_rate) AS mean_rate,
       count(*) FILTER (WHERE occupancy_rate = 100) / nullif(count(occupancy_rate), 0) AS full_share
FROM panel GROUP BY 1, 2
