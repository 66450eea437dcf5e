-- DuckDB's levenshtein counts bytes, so the single edit is sought position by position.
WITH named AS (
    SELECT clientid, dateofbirth, replace(lower(fullname), ' ', '') AS name FROM bank_clients WHERE name <> ''
),
positions AS (
    SELECT a.clientid AS clientid_a, b.clientid AS clientid_b, dateofbirth, a.name AS x, b.name AS y,
        unnest(generate_series(1, greatest(length(a.name), length(b.name)))) AS i
    FROM named a JOIN named b USING (dateofbirth)
    WHERE a.clientid < b.clientid AND abs(length(a.name) - length(b.name)) <= 1
),
shortened AS (
    SELECT *, left(x, i - 1) || substr(x, i + 1) AS x_less, left(y, i - 1) || substr(y, i + 1) AS y_less FROM positions
)
SELECT DISTINCT clientid_a, clientid_b, dateofbirth, (x <> y)::INTEGER AS distance
FROM shortened
WHERE x_less = y OR y_less = x OR (length(x) = length(y) AND x_less = y_less)
