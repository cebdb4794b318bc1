UNPIVOT (SELECT {null_counts} FROM occupancy_raw) ON COLUMNS(*) INTO NAME column_name VALUE null_count
