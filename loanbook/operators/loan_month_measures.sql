WITH m AS (
    SELECT loanid, date, baseloanid,
        upper(rtrim(closure_type)) AS code,
        balance + arrears AS eom,
        principal_due + interest_due + otherdue AS due,
        principal_received + interest_received + otherdue_received + oneoffpayment AS gross,
        lag(balance + arrears) OVER (PARTITION BY loanid ORDER BY date) AS prev_eom
    FROM curated_tape
)
SELECT loanid, date, baseloanid,
    CAST(eom AS DECIMAL(38,2)) AS eom_balance,
    CAST(due AS DECIMAL(38,2)) AS payment_due,
    CAST(CASE WHEN code IN ('05 CONTR. APERTO', '08 PREDISP. CHIUSURA', '10 IN ESSERE', '85 ESTINTA PER SURROGA', '90 ESTINTA', '91 ESTINTA ANT.') THEN gross ELSE 0 END AS DECIMAL(38,2)) AS payment_received,
    CAST(CASE WHEN code IS NOT NULL AND code NOT IN ('05 CONTR. APERTO', '08 PREDISP. CHIUSURA', '10 IN ESSERE', '85 ESTINTA PER SURROGA', '90 ESTINTA', '91 ESTINTA ANT.') THEN 0 WHEN gross - due > 0 THEN gross - due ELSE 0 END AS DECIMAL(38,2)) AS prepayment,
    CAST(CASE WHEN code IS NOT NULL AND code NOT IN ('05 CONTR. APERTO', '08 PREDISP. CHIUSURA', '10 IN ESSERE', '85 ESTINTA PER SURROGA', '90 ESTINTA', '91 ESTINTA ANT.') THEN 0 WHEN due - gross > 0 THEN due - gross ELSE 0 END AS DECIMAL(38,2)) AS underpayment,
    CAST(COALESCE(prev_eom, CASE WHEN date > DATE '2012-07-31' THEN eom END) AS DECIMAL(38,2)) AS som_balance,
    CAST(CASE WHEN code = '92 SOFFERENZA' THEN prev_eom ELSE 0 END AS DECIMAL(38,2)) AS charge_off_balance
FROM m
