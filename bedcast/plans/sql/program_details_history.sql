{panel},
known AS (
  SELECT program_id, occupancy_date, {known_details}
  FROM panel
  WINDOW so_far AS (PARTITION BY program_id ORDER BY occupancy_date),
         later AS (PARTITION BY program_id ORDER BY occupancy_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
marked AS (
  SELECT *, CASE WHEN lag(occupancy_date) OVER d IS NULL OR ({details_row}) IS DISTINCT FROM lag(({details_row})) OVER d
                 THEN 1 ELSE 0 END AS starts
  FROM known WINDOW d AS (PARTITION BY program_id ORDER BY occupancy_date)
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY program_id ORDER BY occupancy_date) AS version FROM marked)
SELECT program_id, CAST(version AS INTEGER) AS version, min(occupancy_date) AS valid_from,
       lead(min(occupancy_date)) OVER (PARTITION BY program_id ORDER BY version) - 1 AS valid_to,
       count(*) AS days, {details}
FROM numbered GROUP BY program_id, version, {details}
