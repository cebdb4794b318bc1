WITH {snapshot},
m AS (SELECT max(occupancy_date) AS mark FROM occupancy_raw),
s AS (
  SELECT max(occupancy_date) AS source_max, count(occupancy_date) AS dated,
         count(*) FILTER (WHERE occupancy_date IS NOT NULL
                          AND ((SELECT mark FROM m) IS NULL OR occupancy_date > (SELECT mark FROM m))) AS new_rows
  FROM snap)
SELECT m.mark, s.source_max, s.new_rows,
       CASE WHEN s.dated = 0 THEN 'empty' WHEN s.new_rows > 0 THEN 'new'
            WHEN s.source_max = m.mark THEN 'unchanged' ELSE 'stale' END AS status
FROM m, s
