{features_cohort}
SELECT pkey, occupancy_date, location_name, avg_capacity_actual_l7d, avg_occupied_l7d,
       avg_occupancy_rate_l7d
FROM kept
