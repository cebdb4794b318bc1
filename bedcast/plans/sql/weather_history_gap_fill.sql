WITH clean AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY stn, wban, date ORDER BY count_temp DESC NULLS LAST,
                                 temp DESC NULLS LAST, temp_max DESC NULLS LAST, temp_min DESC NULLS LAST) AS n
    FROM (SELECT DISTINCT *, CASE WHEN "min" <> 9999.9 THEN "min" END AS temp_min,
                 CASE WHEN "max" <> 9999.9 THEN "max" END AS temp_max FROM weather_history))
  WHERE n = 1
),
days AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM weather_history),
main AS (SELECT * FROM clean WHERE stn = '716240' AND wban = '99999'),
other AS (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY stn, wban) AS place FROM clean
  WHERE (stn, wban) <> ('716240', '99999') AND temp_min IS NOT NULL AND temp_max IS NOT NULL
),
chosen AS (
  SELECT d.date, o.date IS NOT NULL AND (m.temp_min IS NULL OR m.temp_max IS NULL) AS filled, m.temp_min AS m_min,
         m.temp_max AS m_max, o.temp_min AS o_min, o.temp_max AS o_max, o.stn, o.wban
  FROM days d LEFT JOIN main m ON m.date = d.date LEFT JOIN other o ON o.date = d.date AND o.place = 1
)
SELECT date, CASE WHEN filled THEN o_min ELSE m_min END AS temp_min, CASE WHEN filled THEN o_max ELSE m_max END AS temp_max,
       CASE WHEN filled THEN (o_min + o_max) / 2 ELSE (m_min + m_max) / 2 END AS temp_avg,
       CASE WHEN filled THEN stn ELSE '716240' END AS stn, CASE WHEN filled THEN wban ELSE '99999' END AS wban, filled
FROM chosen
