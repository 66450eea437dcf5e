WITH appended AS (
    SELECT applicationid, (SELECT coalesce(max(applicationid), 0) FROM stage_applications)
        + row_number() OVER (ORDER BY applicationid) AS appended_id
    FROM applications ANTI JOIN stage_applications USING (applicationid)
)
SELECT applicationid, row_number() OVER (ORDER BY applicationid) AS stage_id, appended_id
FROM applications LEFT JOIN appended USING (applicationid)
