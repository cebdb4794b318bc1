{panel}, {weather_daily}, {training}
SELECT * FROM training
