WITH exposures AS (
    SELECT clientid, sum(amount)::DECIMAL(25, 2) AS exposure,
        coalesce(sum(amount) FILTER (l.status = 'Просрочен'), 0)::DECIMAL(25, 2) AS overdue_exposure
    FROM loans l JOIN applications USING (applicationid)
    WHERE l.status IN ('Активен', 'Просрочен') AND amount > 0
    GROUP BY clientid
)
SELECT *, row_number() OVER ranking AS exposure_rank,
    (sum(exposure) OVER ranking)::DECIMAL(25, 2) AS cumulative_exposure,
    cumulative_exposure::DOUBLE / (sum(exposure) OVER ())::DOUBLE AS cumulative_share
FROM exposures
WINDOW ranking AS (ORDER BY exposure DESC, clientid)
