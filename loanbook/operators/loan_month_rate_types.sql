WITH r AS (
    SELECT *, upper(rtrim(intratetype)) AS rt, upper(rtrim(intratedes)) AS idx FROM curated_tape
)
SELECT loanid, date,
    CASE WHEN idx IN ('FS ITABOR CHF 6 MESI', 'SARON COMP. 3 MESI', 'CH LIBOR CHF 6 MESI') THEN 'CHF' ELSE 'PL' END AS loan_type,
    CASE WHEN idx IN ('FS ITABOR CHF 6 MESI', 'SARON COMP. 3 MESI', 'CH LIBOR CHF 6 MESI') THEN 'Variable_Rate'
         WHEN rt IN ('FISSO 10 ANNI (RIN)', 'FISSO 5 ANNI', 'TASSO FISSO') OR rt IN ('CONGUAGLIO POSTICIP.') THEN 'Fixed_Rate'
         WHEN rt IN ('BW VAR CON RIC CAPIT', 'MCQ RATA FIX DUR VAR', 'MCQ VAR CON RIC CAP.', 'RATA FIX - DURATAVAR', 'TASSO VARIABILE', 'VAR CON RIC CAP CERT', 'VAR CON RIC CAPITALE') THEN 'Variable_Rate' END AS fixed_floating,
    CASE WHEN rt IN ('BW VAR CON RIC CAPIT', 'MCQ RATA FIX DUR VAR', 'MCQ VAR CON RIC CAP.', 'RATA FIX - DURATAVAR', 'TASSO VARIABILE', 'VAR CON RIC CAP CERT', 'VAR CON RIC CAPITALE') THEN 'Variable' WHEN rt IN ('FISSO 10 ANNI (RIN)', 'FISSO 5 ANNI', 'TASSO FISSO') THEN 'Fixed'
         WHEN rt IN ('CONGUAGLIO POSTICIP.') THEN 'CHF' ELSE 'N/A' END AS option_rate_type,
    CAST(round(baserate, 2) AS DECIMAL(12,2)) AS rate_2dp
FROM r
