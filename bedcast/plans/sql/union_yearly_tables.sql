WITH {snapshot}
SELECT {raw_columns} FROM occupancy_raw
UNION ALL
SELECT {raw_columns_but_extract}, CAST(NULL AS TIMESTAMPTZ) AS extract_date FROM snap
