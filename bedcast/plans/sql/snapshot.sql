-- The snapshot with its date text parsed (null when it is not a real calendar date).
snap AS (
  SELECT * EXCLUDE (OCCUPANCY_DATE),
         CASE WHEN regexp_full_match(trim(OCCUPANCY_DATE),
                '(\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{8})([T ]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?')
              THEN try_strptime(substr(regexp_replace(trim(OCCUPANCY_DATE), '[-/]', '', 'g'), 1, 8), '%Y%m%d')::DATE
         END AS occupancy_date
  FROM occupancy_snapshot
)
