{weather_rows}
SELECT min(date) AS min_date, max(date) AS max_date, count(*) AS row_count, 4 AS column_count,
       TIMESTAMPTZ '2024-03-02 06:00:00+00' AS extract_date
FROM weather_rows
