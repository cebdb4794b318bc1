{panel}
SELECT occupancy_date, capacity_type, count(*) AS programs,
       CAST(sum(capacity_actual) AS BIGINT) AS capacity, CAST(sum(occupied) AS BIGINT) AS occupied,
       CAST(sum(occupied) AS DOUBLE) / nullif(CAST(sum(capacity_actual) AS DOUBLE), 0) AS rate,
       count(*) FILTER (WHERE occupancy_rate = 100) AS full_programs
FROM panel GROUP BY occupancy_date, capacity_type
