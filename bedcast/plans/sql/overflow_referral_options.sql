-- Every full program is compared with every option of its kind; the job never does that.
{log}, {report},
placed AS (SELECT c.*, g.lat, g."long" FROM current c JOIN geo g ON g.location_id = c.location_id
           WHERE g.lat IS NOT NULL AND g."long" IS NOT NULL),
pairs AS (
  SELECT f.pkey, f.occupancy_date, f.program_id, f.location_id, o.pkey AS option_pkey,
         o.program_id AS option_program_id, o.location_id AS option_location_id, o.pred_available AS option_available,
         2 * 6371 * asin(sqrt(least(1, pow(sin(radians(o.lat - f.lat) / 2), 2) + cos(radians(f.lat)) * cos(radians(o.lat))
                                       * pow(sin(radians(o."long" - f."long") / 2), 2)))) AS distance_km
  FROM placed f JOIN placed o ON o.occupancy_date = f.occupancy_date AND o.sector = f.sector
   AND o.capacity_type = f.capacity_type AND o.location_id <> f.location_id
  WHERE f.pred_available = 0 AND o.pred_available >= 1
),
ranked_options AS (
  SELECT *, row_number() OVER (PARTITION BY pkey, occupancy_date ORDER BY round(distance_km, 9), option_pkey) AS option_rank
  FROM pairs
)
SELECT pkey, occupancy_date, option_rank, program_id, location_id, option_pkey, option_program_id, option_location_id,
       option_available, distance_km
FROM ranked_options WHERE option_rank <= 3
