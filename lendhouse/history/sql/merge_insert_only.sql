WITH
-- include: history/first_loaded
SELECT * EXCLUDE (load_dttm) FROM first_loaded
