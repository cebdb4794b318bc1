{weather_rows}, {weather_daily}
SELECT f.feed_key, CAST(f.date - CAST(timezone('UTC', f.fetched_at) AS DATE) AS INTEGER) AS lead_days,
       count(*) AS rows, avg(abs(f.temp_min - o.temp_min)) AS mae_min,
       avg(abs(f.temp_max - o.temp_max)) AS mae_max
FROM (SELECT DISTINCT * FROM weather_rows) f JOIN weather_day o ON o.date = f.date
GROUP BY 1, 2
