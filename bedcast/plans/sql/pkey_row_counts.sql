{features_cohort}
SELECT pkey, count(*) AS n, CAST(count(*) > 5 AS INTEGER) AS flag
FROM (SELECT DISTINCT * FROM features) GROUP BY pkey
