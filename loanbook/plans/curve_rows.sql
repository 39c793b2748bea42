-- Rows of the cohort curves after the reporting cut, with measures and the
-- first and last row of each base loan in each quarter on book.
WITH pop AS (
    SELECT t.*, c.origination_date, c.origination_quarter, c.chf_loan, c.original_balance
    FROM curated_tape t JOIN cohorts_once c ON t.baseloanid = c.baseloanid
    WHERE t.productid = 6 AND t.subaccount IN (0, 1)
      AND t.loanid NOT LIKE '%006-00446%'
      AND (t.loanid_old IS NULL OR (substring(t.loanid_old, 5, 3) NOT IN ('007', '021') AND t.loanid_old NOT LIKE '%006-00446%'))
      AND c.origination_date IS NOT NULL
      AND t.baseloanid NOT IN (SELECT baseloanid FROM exclusion_criteria)
),
m AS (
    SELECT baseloanid, loanid, date, original_balance,
        4 * (year(date) - year(origination_date)) + quarter(date) - quarter(origination_date) AS quarters_on_book,
        CASE WHEN chf_loan = 1 THEN 'CHF' ELSE 'PL' END AS loan_type,
        origination_quarter AS cohort,
        upper(rtrim(closure_type)) AS code,
        balance + arrears AS eom,
        principal_due + interest_due + otherdue AS due,
        principal_received + interest_received + otherdue_received + oneoffpayment AS gross,
        lag(balance + arrears) OVER (PARTITION BY loanid ORDER BY date) AS prev_eom
    FROM pop
),
e AS (
    SELECT *,
        row_number() OVER (PARTITION BY baseloanid, quarters_on_book ORDER BY date, loanid) AS rn_first,
        row_number() OVER (PARTITION BY baseloanid, quarters_on_book ORDER BY date DESC, loanid) AS rn_last
    FROM m
)
SELECT baseloanid, loan_type, cohort, quarters_on_book, original_balance, rn_first, rn_last, eom,
    due AS payment_due,
    CASE WHEN code IN ('05 CONTR. APERTO', '08 PREDISP. CHIUSURA', '10 IN ESSERE', '85 ESTINTA PER SURROGA', '90 ESTINTA', '91 ESTINTA ANT.') THEN gross ELSE 0 END AS payment_received,
    CASE WHEN code IS NOT NULL AND code NOT IN ('05 CONTR. APERTO', '08 PREDISP. CHIUSURA', '10 IN ESSERE', '85 ESTINTA PER SURROGA', '90 ESTINTA', '91 ESTINTA ANT.') THEN 0 WHEN gross - due > 0 THEN gross - due ELSE 0 END AS prepayment,
    CASE WHEN code IS NOT NULL AND code NOT IN ('05 CONTR. APERTO', '08 PREDISP. CHIUSURA', '10 IN ESSERE', '85 ESTINTA PER SURROGA', '90 ESTINTA', '91 ESTINTA ANT.') THEN 0 WHEN due - gross > 0 THEN due - gross ELSE 0 END AS underpayment,
    COALESCE(prev_eom, CASE WHEN date > DATE '2012-07-31' THEN eom END) AS som,
    CASE WHEN code = '92 SOFFERENZA' THEN prev_eom ELSE 0 END AS charge_off_balance
FROM e
WHERE date > DATE '2012-10-01'
