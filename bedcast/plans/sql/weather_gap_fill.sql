{weather_rows}
SELECT * FROM gap_fill
