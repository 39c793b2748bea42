WITH t AS (
    SELECT baseloanid, bool_or(COALESCE(upper(rtrim(intratedes)) IN ('FS ITABOR CHF 6 MESI', 'SARON COMP. 3 MESI', 'CH LIBOR CHF 6 MESI'), false)) AS by_index, count(*) AS n_rows
    FROM curated_tape GROUP BY baseloanid
)
SELECT t.baseloanid, c.chf_loan = 1 AS by_flag, t.by_index, t.n_rows
FROM t JOIN cohorts_once c ON t.baseloanid = c.baseloanid
WHERE (c.chf_loan = 1) <> t.by_index
