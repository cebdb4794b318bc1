{panel}
SELECT CAST(date_trunc('month', occupancy_date) AS DATE) AS month, sector,
       count(occupancy_rate) AS days,
       count(*) FILTER (WHERE occupancy_rate = 100) AS full_days,
       count(*) FILTER (WHERE occupancy_rate = 100) / nullif(count(occupancy_rate), 0) AS full_share
FROM panel GROUP BY 1, 2
