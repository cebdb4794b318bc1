SELECT extract_date, count(*) AS rows,
       strftime(timezone('America/New_York', extract_date), '%Y-%m-%d %I:%M %p') AS local_text
FROM occupancy_raw GROUP BY extract_date
