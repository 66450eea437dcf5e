WITH
-- include: marts/applications_by_month
SELECT * FROM applications_by_month
