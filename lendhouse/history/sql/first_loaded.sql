-- Each application's row with the earliest load time.
first_loaded AS (
    SELECT DISTINCT * FROM stage_applications QUALIFY load_dttm = min(load_dttm) OVER (PARTITION BY applicationid)
)
