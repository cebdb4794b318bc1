{log}, {panel_body},
s AS (
  SELECT r.Yes AS y, coalesce(p.occupancy_rate = 100, false) AS is_full
  FROM dlog r JOIN panel p ON p.program_id = r.program_id AND p.occupancy_date = r.occupancy_date
  WHERE r.Yes IS NOT NULL
),
t AS (SELECT DISTINCT y AS threshold FROM s),
c AS (
  SELECT threshold,
         count(*) FILTER (WHERE s.y >= threshold AND is_full) AS tp,
         count(*) FILTER (WHERE s.y >= threshold AND NOT is_full) AS fp,
         count(*) FILTER (WHERE s.y < threshold AND is_full) AS fn
  FROM t CROSS JOIN s GROUP BY threshold
)
SELECT threshold, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1, (SELECT count(*) FROM s) AS rows
FROM c ORDER BY f1 DESC NULLS LAST, threshold LIMIT 1
