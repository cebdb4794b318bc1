SELECT occupancy_date,
  CAST(year(occupancy_date) AS INTEGER) AS occupancy_date_year,
  CAST(CASE WHEN month(occupancy_date) <= 6 THEN 1 ELSE 2 END AS INTEGER) AS occupancy_date_half,
  CAST(quarter(occupancy_date) AS INTEGER) AS occupancy_date_quarter,
  CAST(month(occupancy_date) AS INTEGER) AS occupancy_date_month,
  CAST(day(occupancy_date) AS INTEGER) AS occupancy_date_day,
  CAST(dayofweek(occupancy_date) + 1 AS INTEGER) AS occupancy_date_wday,
  CAST(day(occupancy_date) AS INTEGER) AS occupancy_date_mday,
  CAST(occupancy_date - CAST(date_trunc('quarter', occupancy_date) AS DATE) + 1 AS INTEGER) AS occupancy_date_qday,
  CAST(dayofyear(occupancy_date) AS INTEGER) AS occupancy_date_yday,
  CAST((day(occupancy_date) + dayofweek(CAST(date_trunc('month', occupancy_date) AS DATE)) + 1 - 2) // 7 + 1 AS INTEGER) AS occupancy_date_mweek,
  CAST((dayofyear(occupancy_date) - 1) // 7 + 1 AS INTEGER) AS occupancy_date_week,
  CAST(((dayofyear(occupancy_date) - 1) // 7 + 1) % 2 AS INTEGER) AS occupancy_date_week2,
  CAST(((dayofyear(occupancy_date) - 1) // 7 + 1) % 3 AS INTEGER) AS occupancy_date_week3,
  CAST(((dayofyear(occupancy_date) - 1) // 7 + 1) % 4 AS INTEGER) AS occupancy_date_week4,
  CAST(day(occupancy_date) // 7 + 1 AS INTEGER) AS occupancy_date_mday7
FROM (SELECT DISTINCT occupancy_date FROM occupancy_raw)
