WITH
-- include: quality/valid_rows
SELECT loanid, reject_reason FROM checked_loans
