WITH
-- include: marts/current_profiles
SELECT * FROM profiles
