WITH
-- include: quality/valid_rows
SELECT clientid, reject_reason FROM checked_clients
