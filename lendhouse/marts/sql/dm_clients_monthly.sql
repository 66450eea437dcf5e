WITH
-- include: marts/current_profiles
,
-- include: marts/applicants_by_month
FROM applicants_by_month
