SELECT baseloanid,
    min(origination_date) AS origination_date,
    year(min(origination_date)) || 'Q' || quarter(min(origination_date)) AS origination_quarter,
    CASE WHEN count(*) FILTER (upper(chf_loan_flag) = 'Y') > 0 THEN 1 ELSE 0 END AS chf_loan,
    CAST(sum(original_principal_balance) AS DECIMAL(38,2)) AS original_balance
FROM accounts_once WHERE baseloanid IS NOT NULL GROUP BY baseloanid
