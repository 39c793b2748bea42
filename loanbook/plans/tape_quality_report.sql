WITH v AS (SELECT *, count(*) AS copies FROM loan_months GROUP BY ALL),
k AS (SELECT loanid, date, sum(copies) AS n_rows, count(*) AS n_distinct FROM v GROUP BY loanid, date)
SELECT 'duplicate_key' AS "check", (SELECT count(*) FROM k WHERE n_rows > 1) AS n_failures
UNION ALL SELECT 'conflicting_key', (SELECT count(*) FROM k WHERE n_distinct > 1)
UNION ALL SELECT 'duplicate_cohort_key', (SELECT count(*) FROM (SELECT baseloanid FROM cohort_dates GROUP BY baseloanid HAVING count(*) > 1))
UNION ALL SELECT 'missing_month', (SELECT count(*) FROM missing_months)
UNION ALL SELECT 'null_balance', (SELECT count(*) FROM loan_months WHERE balance IS NULL)
UNION ALL SELECT 'null_arrears', (SELECT count(*) FROM loan_months WHERE arrears IS NULL)
UNION ALL SELECT 'null_dpd', (SELECT count(*) FROM loan_months WHERE dpd IS NULL)
UNION ALL SELECT 'null_closure_type', (SELECT count(*) FROM loan_months WHERE closure_type IS NULL)
UNION ALL SELECT 'unknown_closure_type', (SELECT count(*) FROM loan_months WHERE closure_type IS NOT NULL AND upper(rtrim(closure_type)) NOT IN ('05 CONTR. APERTO', '08 PREDISP. CHIUSURA', '10 IN ESSERE', '85 ESTINTA PER SURROGA', '90 ESTINTA', '91 ESTINTA ANT.', '92 SOFFERENZA'))
UNION ALL SELECT 'unknown_rate_type', (SELECT count(*) FROM loan_months WHERE intratetype IS NOT NULL
    AND upper(rtrim(intratetype)) NOT IN ('FISSO 10 ANNI (RIN)', 'FISSO 5 ANNI', 'TASSO FISSO') AND upper(rtrim(intratetype)) NOT IN ('CONGUAGLIO POSTICIP.') AND upper(rtrim(intratetype)) NOT IN ('BW VAR CON RIC CAPIT', 'MCQ RATA FIX DUR VAR', 'MCQ VAR CON RIC CAP.', 'RATA FIX - DURATAVAR', 'TASSO VARIABILE', 'VAR CON RIC CAP CERT', 'VAR CON RIC CAPITALE'))
UNION ALL SELECT 'no_cohort', (SELECT count(DISTINCT baseloanid) FROM loan_months WHERE baseloanid NOT IN (SELECT baseloanid FROM cohort_dates))
