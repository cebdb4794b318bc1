-- Every target is joined to the days of every range; the job never does that.
{panel},
ranges AS (SELECT unnest([1, 3, 7, 14, 28]) AS back),
forecasts AS (
  SELECT r.back, l.lead, t.program_id, t.occupancy_date, t.occupied, avg(h.occupied) AS forecast
  FROM panel t CROSS JOIN ranges r CROSS JOIN (SELECT unnest(range(5)) AS lead) l
  JOIN panel h ON h.program_id = t.program_id
   AND h.occupancy_date BETWEEN t.occupancy_date - CAST(l.lead + r.back AS INTEGER)
                            AND t.occupancy_date - CAST(l.lead + 1 AS INTEGER)
  WHERE t.occupied IS NOT NULL GROUP BY ALL
),
counted AS (SELECT *, count(forecast) OVER (PARTITION BY program_id, occupancy_date, lead) AS n FROM forecasts)
SELECT back AS lookback_days, lead AS lead_days, count(*) AS rows, avg(abs(forecast - occupied)) AS mae,
       avg(forecast - occupied) AS bias
FROM counted WHERE n = 5 GROUP BY back, lead
