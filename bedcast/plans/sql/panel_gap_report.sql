WITH d AS (SELECT DISTINCT program_id, occupancy_date FROM occupancy_raw),
g AS (SELECT *, occupancy_date - lag(occupancy_date) OVER (PARTITION BY program_id ORDER BY occupancy_date) - 1 AS gap FROM d)
SELECT program_id, min(occupancy_date) AS first_date, max(occupancy_date) AS last_date,
       count(*) AS days, CAST(max(occupancy_date) - min(occupancy_date) + 1 - count(*) AS BIGINT) AS missing_days,
       CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap
FROM g GROUP BY program_id
