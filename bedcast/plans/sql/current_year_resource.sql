SELECT package_id, resource_id, name, format, last_modified
FROM resource_catalog
WHERE lower(trim(format)) IN ('csv', 'geojson') AND last_modified IS NOT NULL
  AND package_id IN (SELECT package_id FROM resource_catalog WHERE lower(trim(name)) = 'daily shelter occupancy')
  AND name NOT LIKE '%2022%' AND name NOT LIKE '%2021%'
ORDER BY last_modified DESC, resource_id LIMIT 1
