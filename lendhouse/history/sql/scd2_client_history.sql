WITH
-- include: history/client_versions
SELECT * FROM client_versions
