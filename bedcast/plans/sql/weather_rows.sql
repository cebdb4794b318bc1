-- Stored forecast replies classified, and the daily rows of the usable ones.
WITH wv AS (
  SELECT *, status_code <> 200 AS bad_status,
         body IS NULL OR NOT json_valid(body) AS bad_json
  FROM weather_response
),
wc AS (
  SELECT *, CASE WHEN bad_status THEN 'status'
                 WHEN bad_json THEN 'unparseable'
                 WHEN coalesce(json_type(CASE WHEN bad_json THEN '{}' ELSE body END, '$.DailyForecasts'), '') <> 'ARRAY'
                   THEN 'no_forecasts' END AS reason
  FROM wv
),
we AS (
  SELECT fetch_id, feed_key, fetched_at, unnest(json_extract(body, '$.DailyForecasts[*]')) AS d
  FROM wc WHERE reason IS NULL
),
weather_rows AS (
  SELECT fetch_id, feed_key, fetched_at,
         CAST(timezone('UTC', try_cast(d->>'$.Date' AS TIMESTAMPTZ)) AS DATE) AS date,
         try_cast(d->>'$.Temperature.Minimum.Value' AS DOUBLE) AS temp_min,
         try_cast(d->>'$.Temperature.Maximum.Value' AS DOUBLE) AS temp_max,
         (try_cast(d->>'$.Temperature.Minimum.Value' AS DOUBLE)
          + try_cast(d->>'$.Temperature.Maximum.Value' AS DOUBLE)) / 2 AS temp_avg
  FROM we
),
latest_fc AS (
  SELECT date, temp_min, temp_max, temp_avg FROM (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY fetched_at DESC, fetch_id DESC) AS n
    FROM (SELECT DISTINCT * FROM weather_rows)
    WHERE feed_key = 'LK-40352' AND date >= DATE '{weather_as_of}')
  WHERE n = 1
),
spine AS (
  SELECT CAST(unnest(generate_series(DATE '{weather_as_of}', DATE '{weather_as_of}' + 4, INTERVAL 1 DAY)) AS DATE) AS date
),
gap_fill AS (
  SELECT s.date,
         CASE WHEN l.temp_min IS NULL THEN m.mn ELSE l.temp_min END AS temp_min,
         CASE WHEN l.temp_min IS NULL THEN m.mx ELSE l.temp_max END AS temp_max,
         CASE WHEN l.temp_min IS NULL THEN m.av ELSE l.temp_avg END AS temp_avg,
         l.temp_min IS NULL AS filled
  FROM spine s LEFT JOIN latest_fc l USING (date)
  CROSS JOIN (SELECT avg(temp_min) AS mn, avg(temp_max) AS mx, avg(temp_avg) AS av FROM latest_fc) m
)
