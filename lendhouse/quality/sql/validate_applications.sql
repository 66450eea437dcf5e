WITH
-- include: quality/valid_rows
SELECT applicationid, reject_reason FROM checked_applications
