WITH g AS (
    SELECT t.date, t.branchid, CAST(sum(m.prepayment) AS DECIMAL(38,2)) AS prepayment,
        CAST(COALESCE(sum(m.prepayment) FILTER (WHERE upper(rtrim(t.closure_type)) = '85 ESTINTA PER SURROGA'), 0) AS DECIMAL(38,2)) AS refinanced,
        CAST(sum(m.som_balance) AS DECIMAL(38,2)) AS som_balance
    FROM curated_tape t JOIN loan_month_measures m ON m.loanid = t.loanid AND m.date = t.date
    WHERE t.productid = 6 GROUP BY t.date, t.branchid
),
s AS (
    SELECT *, CASE WHEN som_balance <> 0 THEN least(greatest(CAST(prepayment AS DOUBLE) / CAST(som_balance AS DOUBLE), 0.0), 1.0) END AS smm FROM g
)
SELECT *, 1 - pow(1 - smm, 12) AS cpr FROM s
