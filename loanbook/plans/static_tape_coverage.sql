WITH s AS (
    SELECT DISTINCT NULLIF(regexp_replace(loan_id_current, '^\s+|\s+$', '', 'g'), '') AS loanid FROM static_tape
),
t AS (SELECT DISTINCT loanid FROM curated_tape)
SELECT loanid, 'no_static' AS side FROM t WHERE loanid NOT IN (SELECT loanid FROM s WHERE loanid IS NOT NULL)
UNION ALL
SELECT loanid, 'no_tape' FROM s WHERE loanid IS NOT NULL AND loanid NOT IN (SELECT loanid FROM t)
