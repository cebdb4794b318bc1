WITH {weather_daily}
SELECT * FROM weather_day
