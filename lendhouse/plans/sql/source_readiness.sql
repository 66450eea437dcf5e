WITH days AS (
    SELECT unnest(generate_series(min(loaddate::DATE), max(loaddate::DATE), INTERVAL 1 DAY))::DATE AS load_date
    FROM data_load_status
)
SELECT load_date, count(status) AS ledger_rows, count(*) FILTER (status <> 'DONE') AS blocking_rows,
    string_agg(DISTINCT tablename, ', ' ORDER BY tablename) FILTER (status <> 'DONE') AS blocking_tables,
    blocking_rows = 0 AS ready
FROM days LEFT JOIN data_load_status ON loaddate::DATE = load_date
GROUP BY load_date
