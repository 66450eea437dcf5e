WITH
-- include: history/first_loaded
SELECT * FROM first_loaded
