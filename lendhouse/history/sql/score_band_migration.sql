WITH banded AS (
    SELECT clientid, load_dttm, if(score BETWEEN 300 AND 850, score // 50 * 50, -1) AS band
    FROM stage_clients LEFT JOIN credit_scores USING (creditscoreid)
),
moves AS (
    SELECT arg_max(band, load_dttm) FILTER (load_dttm <= TIMESTAMP '2024-06-01') AS from_band,
        arg_max(band, load_dttm) FILTER (load_dttm <= TIMESTAMP '2025-06-01') AS to_band
    FROM banded
    GROUP BY clientid
),
origins AS (SELECT from_band, count(*) AS n FROM moves GROUP BY ALL)
SELECT from_band, to_band, count(*) AS client_count,
    ((20000 * count(*) + n) // (2 * n) * 0.01)::DECIMAL(5, 2) AS share
FROM moves JOIN origins USING (from_band)
GROUP BY from_band, to_band, n
