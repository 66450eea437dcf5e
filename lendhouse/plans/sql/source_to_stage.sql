WITH
-- include: plans/stage_outcomes
SELECT source_table, extracted AS num_rows_extracted, if(refused, 0, valid) AS num_rows_loaded,
    if(refused, 'FAILURE', 'SUCCESS') AS status
FROM stage_outcomes
