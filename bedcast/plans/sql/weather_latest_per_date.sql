{weather_rows}
SELECT * FROM latest_fc
