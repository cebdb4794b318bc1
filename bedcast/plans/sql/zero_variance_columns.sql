{panel}, {weather_daily}, {training},
tr AS (SELECT * FROM training WHERE split = 'train')
{constant_predictors}
