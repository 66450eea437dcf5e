SELECT DISTINCT * EXCLUDE (load_dttm), min(load_dttm) OVER loads AS first_load_dttm,
    max(load_dttm) OVER loads AS last_load_dttm
FROM stage_applications
WINDOW loads AS (PARTITION BY applicationid)
QUALIFY load_dttm = last_load_dttm
