weather_day AS (
  SELECT date, temp_min, temp_max, (temp_min + temp_max) / 2 AS temp_avg FROM (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY count_temp DESC NULLS LAST,
                                 temp DESC NULLS LAST, temp_max DESC NULLS LAST,
                                 temp_min DESC NULLS LAST) AS n
    FROM (SELECT DISTINCT *, CASE WHEN "min" <> 9999.9 THEN "min" END AS temp_min,
                 CASE WHEN "max" <> 9999.9 THEN "max" END AS temp_max
          FROM weather_history WHERE stn = '716240' AND wban = '99999'))
  WHERE n = 1
)
