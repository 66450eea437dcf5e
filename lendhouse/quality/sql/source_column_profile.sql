WITH cells AS (
    SELECT 'bank_clients' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bank_clients) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'applications', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM applications) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'loans', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM loans) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
counted AS (SELECT *, count(value) OVER (PARTITION BY source_table, column_name, value) AS holders FROM cells),
declared AS (
    SELECT table_name AS source_table, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE table_name IN ('bank_clients', 'applications', 'loans')
)
SELECT source_table, column_name, count(holders) AS row_count, count(holders) - count(value) AS null_rows,
    count(DISTINCT value) AS distinct_values, coalesce(max(holders), 0) AS top_value_rows,
    CASE WHEN is_text THEN count(*) FILTER (value = '') END AS empty_rows,
    CASE WHEN is_text THEN max(length(value))::INTEGER END AS max_length
FROM declared LEFT JOIN counted USING (source_table, column_name)
GROUP BY source_table, column_name, is_text
