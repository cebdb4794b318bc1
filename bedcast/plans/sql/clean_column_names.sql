WITH c AS (
  SELECT CAST(column_index AS INTEGER) AS position, column_name AS source_name
  FROM duckdb_columns() WHERE table_name = 'occupancy_snapshot'
),
b AS (
  SELECT *, regexp_replace(regexp_replace(lower(
             regexp_replace(regexp_replace(source_name, '([A-Z]+)([A-Z][a-z])', '\1_\2', 'g'),
                            '([a-z0-9])([A-Z])', '\1_\2', 'g')),
             '[^0-9a-z]+', '_', 'g'), '^_+|_+$', '', 'g') AS base
  FROM c
),
x AS (SELECT *, CASE WHEN regexp_matches(base, '^[0-9]') THEN 'x' || base ELSE base END AS b2 FROM b),
n AS (SELECT *, row_number() OVER (PARTITION BY b2 ORDER BY position) AS k FROM x)
SELECT position, source_name, CASE WHEN k = 1 THEN b2 ELSE b2 || '_' || k END AS clean_name FROM n
