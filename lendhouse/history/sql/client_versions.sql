-- The clients' distinct stage rows, their history with one version per change, and with one per row.
client_states AS (
    SELECT DISTINCT *,
        to_json([fullname, dateofbirth::VARCHAR, email, phone, registrationdate::VARCHAR,
            jobcategoryid::VARCHAR, creditscoreid::VARCHAR])::VARCHAR AS state
    FROM stage_clients
),
client_rows AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY clientid ORDER BY load_dttm) AS opens
    FROM client_states
),
client_versions AS (
    SELECT * EXCLUDE (load_dttm, state, opens), load_dttm AS valid_from_dttm,
        coalesce(strftime(lead(load_dttm) OVER (PARTITION BY clientid ORDER BY load_dttm), '%Y-%m-%d %H:%M:%S'),
            '9999-12-31 23:59:59') AS valid_to_dttm
    FROM client_rows
    WHERE opens
),
every_row_versions AS (
    SELECT * EXCLUDE (load_dttm, state), load_dttm AS valid_from_dttm, (
        SELECT coalesce(strftime(min(later.load_dttm), '%Y-%m-%d %H:%M:%S'), '9999-12-31 23:59:59')
        FROM client_states later
        WHERE later.clientid = this.clientid AND later.load_dttm > this.load_dttm AND later.state <> this.state
    ) AS valid_to_dttm
    FROM client_states this
)
