WITH r AS (
  SELECT program_id, occupancy_date, extract_date,
         min(extract_date) OVER (PARTITION BY occupancy_date) AS day_first,
         min(extract_date) OVER (PARTITION BY program_id, occupancy_date) AS key_first
  FROM occupancy_raw)
SELECT occupancy_date, count(*) AS late_rows,
       CAST(max(floor(epoch_us(extract_date - day_first) / 86400000000)) AS INTEGER) AS max_delay_days
FROM r WHERE extract_date > day_first AND extract_date = key_first
GROUP BY occupancy_date
