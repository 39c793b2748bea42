WITH months AS (
    SELECT i, last_day(DATE '2023-05-01' - to_months(CAST(11 - i AS INTEGER))) AS day FROM range(12) r(i)
), record AS (
    SELECT t.loanid,
        string_agg(CASE s.arrears_bucket
            WHEN 'Performing' THEN '0' WHEN '1-30 Days in Arrears' THEN '1' WHEN '31-60 Days in Arrears' THEN '2'
            WHEN '61-90 Days in Arrears' THEN '3' WHEN '90-180 Days in Arrears' THEN '4'
            WHEN '180-360 Days in Arrears' THEN '5' WHEN '360+ Days in Arrears' THEN '6'
            WHEN 'Charged-off' THEN 'X' ELSE '-' END, '' ORDER BY months.i) AS pay_string,
        CAST(COALESCE(sum(m.payment_received), 0) AS DECIMAL(38,2)) AS cash_12m
    FROM (SELECT DISTINCT loanid FROM curated_tape WHERE date = DATE '2023-05-31') t CROSS JOIN months
    LEFT JOIN loan_month_states s ON s.loanid = t.loanid AND s.date = months.day
    LEFT JOIN loan_month_measures m ON m.loanid = t.loanid AND m.date = months.day
    GROUP BY t.loanid
)
SELECT t.loanid, t.baseloanid, t.closure_type, t.balance, t.arrears, t.dpd, t.totalrate,
    a.origination_date, a.maturity_date,
    12 * (year(a.maturity_date) - 2023) + month(a.maturity_date) - 5 AS remaining_months,
    a.original_principal_balance AS original_balance, a.original_ltv, a.property_region, r.pay_string, r.cash_12m
FROM curated_tape t JOIN record r ON r.loanid = t.loanid
LEFT JOIN accounts_once a ON a.loan_id_current = t.loanid
WHERE t.date = DATE '2023-05-31' AND t.productid = 6 AND COALESCE(t.balance, 0) + COALESCE(t.arrears, 0) > 0
    AND t.baseloanid NOT IN (SELECT baseloanid FROM exclusion_criteria WHERE upper(rtrim(criteria)) = 'SOLD' AND baseloanid IS NOT NULL)
