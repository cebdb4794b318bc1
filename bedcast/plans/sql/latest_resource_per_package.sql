SELECT package_id, resource_id, name, format, last_modified,
       CAST(year(timezone('UTC', last_modified)) AS INTEGER) AS last_modified_year
FROM (
  SELECT *, row_number() OVER (PARTITION BY package_id ORDER BY last_modified DESC, resource_id) AS n
  FROM resource_catalog
  WHERE lower(trim(format)) IN ('csv', 'geojson') AND last_modified IS NOT NULL)
WHERE n = 1
