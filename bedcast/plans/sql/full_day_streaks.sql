{panel},
isl AS (
  SELECT program_id, occupancy_date,
         occupancy_date - CAST(row_number() OVER (PARTITION BY program_id ORDER BY occupancy_date) AS INTEGER) AS g
  FROM panel WHERE occupancy_rate = 100
),
st AS (SELECT program_id, g, count(*) AS len, min(occupancy_date) AS s FROM isl GROUP BY 1, 2)
SELECT program_id, CAST(max(len) AS INTEGER) AS longest,
       arg_min(s, (-len, s)) AS streak_start, count(*) AS streaks
FROM st GROUP BY program_id
