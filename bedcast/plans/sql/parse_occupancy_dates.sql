WITH t AS (SELECT OCCUPANCY_DATE AS date_text, count(*) AS rows FROM occupancy_snapshot GROUP BY 1),
m AS (
  SELECT *, trim(date_text) AS s,
         regexp_full_match(trim(date_text),
           '(\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{8})([T ]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?') AS ok
  FROM t)
SELECT date_text,
       CASE WHEN ok THEN try_strptime(substr(regexp_replace(s, '[-/]', '', 'g'), 1, 8), '%Y%m%d')::DATE END AS occupancy_date,
       rows
FROM m
