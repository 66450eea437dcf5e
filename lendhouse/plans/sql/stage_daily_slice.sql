SELECT * FROM stage_applications WHERE load_dttm::DATE = DATE '2025-05-30'
