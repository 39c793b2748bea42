WITH r AS (
    SELECT *,
        CASE WHEN upper(rtrim(intratedes)) IN ('FS ITABOR CHF 6 MESI', 'SARON COMP. 3 MESI', 'CH LIBOR CHF 6 MESI') THEN 'CHF' ELSE 'PL' END AS loan_type,
        CASE WHEN upper(rtrim(intratedes)) IN ('FS ITABOR CHF 6 MESI', 'SARON COMP. 3 MESI', 'CH LIBOR CHF 6 MESI') THEN 'Variable_Rate'
             WHEN upper(rtrim(intratetype)) IN ('FISSO 10 ANNI (RIN)', 'FISSO 5 ANNI', 'TASSO FISSO') OR upper(rtrim(intratetype)) IN ('CONGUAGLIO POSTICIP.') THEN 'Fixed_Rate'
             WHEN upper(rtrim(intratetype)) IN ('BW VAR CON RIC CAPIT', 'MCQ RATA FIX DUR VAR', 'MCQ VAR CON RIC CAP.', 'RATA FIX - DURATAVAR', 'TASSO VARIABILE', 'VAR CON RIC CAP CERT', 'VAR CON RIC CAPITALE') THEN 'Variable_Rate' END AS int_rate_type,
        upper(rtrim(closure_type)) AS code,
        principal_due + interest_due + otherdue AS due,
        principal_received + interest_received + otherdue_received + oneoffpayment AS gross
    FROM curated_tape WHERE productid = 6
),
m AS (
    SELECT date, loan_type, int_rate_type,
        CASE WHEN code IS NOT NULL AND code NOT IN ('05 CONTR. APERTO', '08 PREDISP. CHIUSURA', '10 IN ESSERE', '85 ESTINTA PER SURROGA', '90 ESTINTA', '91 ESTINTA ANT.') THEN 0 WHEN gross - due > 0 THEN gross - due ELSE 0 END AS prepayment,
        COALESCE(lag(balance + arrears) OVER (PARTITION BY loanid ORDER BY date),
                 CASE WHEN date > DATE '2012-07-31' THEN balance + arrears END) AS som
    FROM r
),
g AS (
    SELECT date, loan_type, int_rate_type,
        CASE WHEN sum(som) <> 0 THEN CAST(sum(prepayment) AS DOUBLE) / CAST(sum(som) AS DOUBLE) END AS raw
    FROM m GROUP BY date, loan_type, int_rate_type
)
SELECT date, loan_type, int_rate_type, CASE WHEN raw < 0 THEN 0.0 WHEN raw > 1 THEN 1.0 ELSE raw END AS smm, 1 - pow(1 - (CASE WHEN raw < 0 THEN 0.0 WHEN raw > 1 THEN 1.0 ELSE raw END), 12) AS cpr
FROM g
