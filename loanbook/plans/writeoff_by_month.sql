WITH r AS (
    SELECT *, upper(rtrim(closure_type)) = '92 SOFFERENZA' AS co,
        CASE WHEN upper(rtrim(intratedes)) IN ('FS ITABOR CHF 6 MESI', 'SARON COMP. 3 MESI', 'CH LIBOR CHF 6 MESI') THEN 'CHF' ELSE 'PL' END AS loan_type
    FROM curated_tape WHERE productid = 6
),
f AS (SELECT loanid, min(date) AS first_co FROM r WHERE co GROUP BY loanid)
SELECT r.date, r.loan_type, CAST(sum(r.writeoff) AS DECIMAL(38,2)) AS writeoff,
    count(*) FILTER (WHERE r.co AND r.date = f.first_co) AS n_new_charge_offs,
    count(*) FILTER (WHERE r.co) AS n_charged_off
FROM r LEFT JOIN f ON r.loanid = f.loanid
GROUP BY r.date, r.loan_type
HAVING count(*) FILTER (WHERE r.writeoff > 0) > 0 OR count(*) FILTER (WHERE r.co) > 0
