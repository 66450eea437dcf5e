WITH loads AS (SELECT DISTINCT applicationid, load_dttm, status FROM stage_applications)
SELECT a.status AS from_status, b.status AS to_status, count(*) AS step_count,
    count(DISTINCT a.applicationid) AS application_count,
    (((200 * sum(b.load_dttm::DATE - a.load_dttm::DATE) + count(*)) // (2 * count(*)))::BIGINT * 0.01)::DECIMAL(12, 2)
        AS avg_days
FROM loads b ASOF JOIN loads a ON a.applicationid = b.applicationid AND b.load_dttm > a.load_dttm
GROUP BY ALL
