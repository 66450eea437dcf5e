WITH
-- include: marts/applications_by_month
SELECT * EXCLUDE (analysis) FROM applications_by_month
