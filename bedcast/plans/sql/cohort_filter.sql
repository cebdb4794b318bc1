{panel}
SELECT program_id, occupancy_date, organization_id, model_cohort_adj FROM panel
WHERE organization_id IN (1, 15, 6) AND model_cohort_adj = 1
