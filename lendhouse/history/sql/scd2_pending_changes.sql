WITH latest AS (
    SELECT DISTINCT * FROM stage_clients QUALIFY load_dttm = max(load_dttm) OVER (PARTITION BY clientid)
),
compared AS (
    SELECT clientid, load_dttm, concat_ws(',',
        if(l.fullname IS DISTINCT FROM b.fullname, 'fullname', NULL),
        if(l.dateofbirth IS DISTINCT FROM b.dateofbirth, 'dateofbirth', NULL),
        if(l.email IS DISTINCT FROM b.email, 'email', NULL),
        if(l.phone IS DISTINCT FROM b.phone, 'phone', NULL),
        if(l.registrationdate IS DISTINCT FROM b.registrationdate, 'registrationdate', NULL),
        if(l.jobcategoryid IS DISTINCT FROM b.jobcategoryid, 'jobcategoryid', NULL),
        if(l.creditscoreid IS DISTINCT FROM b.creditscoreid, 'creditscoreid', NULL)) AS differences
    FROM latest l JOIN bank_clients b USING (clientid)
)
SELECT clientid, 'changed' AS change_type, differences AS changed_columns, load_dttm AS last_load_dttm
FROM compared WHERE differences <> ''
UNION ALL SELECT clientid, 'new', NULL, NULL FROM bank_clients ANTI JOIN latest USING (clientid)
UNION ALL SELECT clientid, 'missing', NULL, load_dttm FROM latest ANTI JOIN bank_clients USING (clientid)
