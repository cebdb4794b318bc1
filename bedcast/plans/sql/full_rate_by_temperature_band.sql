{panel}, {weather_daily}
SELECT CAST(floor(w.temp_avg / 10) * 10 AS INTEGER) AS band_low, p.capacity_type,
       count(p.occupancy_rate) AS days,
       count(*) FILTER (WHERE p.occupancy_rate = 100) / nullif(count(p.occupancy_rate), 0) AS full_share,
       avg(p.occupancy_rate) AS mean_rate
FROM panel p JOIN weather_day w ON w.date = p.occupancy_date
WHERE w.temp_avg IS NOT NULL
GROUP BY 1, 2
