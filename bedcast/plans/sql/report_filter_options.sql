{log}, {report}
SELECT DISTINCT 'location' AS level, loc_info AS value FROM report
UNION
SELECT DISTINCT 'organization', org_info FROM report
UNION
SELECT DISTINCT 'program', prog_info FROM report WHERE organization_id IN (1)
UNION ALL
SELECT 'date_min', strftime(min(occupancy_date), '%Y-%m-%d') FROM report HAVING count(*) > 0
UNION ALL
SELECT 'date_max', strftime(max(occupancy_date), '%Y-%m-%d') FROM report HAVING count(*) > 0
