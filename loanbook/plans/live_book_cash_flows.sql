-- The projection walked month by month for every account.
SELECT k AS month_ahead, sum(b) AS opening_balance, sum(r * l) AS interest, sum(s) AS scheduled,
    sum(smm * (l - s)) AS prepaid, sum(b - l) AS defaulted
FROM (
    WITH RECURSIVE m AS (
        SELECT t.loanid, t.date, m.prepayment, m.charge_off_balance, m.som_balance,
            min(CASE WHEN upper(rtrim(t.closure_type)) = '92 SOFFERENZA' THEN t.date END) OVER (PARTITION BY t.loanid) AS defaulted
        FROM curated_tape t JOIN loan_month_measures m ON m.loanid = t.loanid AND m.date = t.date
        WHERE t.productid = 6
    ), rates AS (
        SELECT CASE WHEN sum(som_balance) > 0 THEN CAST(sum(prepayment) AS DOUBLE) / CAST(sum(som_balance) AS DOUBLE) ELSE 0 END AS smm,
            CASE WHEN sum(som_balance) > 0 THEN CAST(sum(charge_off_balance) AS DOUBLE) / CAST(sum(som_balance) AS DOUBLE) ELSE 0 END AS mdr
        FROM m WHERE date BETWEEN DATE '2022-06-01' AND DATE '2023-05-31' AND (defaulted IS NULL OR date <= defaulted)
    ), flows AS (
        SELECT loanid, 1 AS k, greatest(remaining_months, 1) AS n, CAST(totalrate AS DOUBLE) / 1200 AS r, CAST(balance AS DOUBLE) AS b
        FROM cutoff_loan_tape
        WHERE upper(rtrim(closure_type)) IS DISTINCT FROM '92 SOFFERENZA' AND balance > 0
            AND totalrate IS NOT NULL AND remaining_months IS NOT NULL
        UNION ALL
        SELECT loanid, k + 1, n, r,
            (b * (1 - mdr) - b * (1 - mdr) * CASE WHEN r = 0 THEN 1.0 / (n - k + 1) ELSE r / (pow(1 + r, n - k + 1) - 1) END) * (1 - smm)
        FROM flows, rates WHERE k < n
    )
    SELECT k, r, b, smm, b * (1 - mdr) AS l,
        b * (1 - mdr) * CASE WHEN r = 0 THEN 1.0 / (n - k + 1) ELSE r / (pow(1 + r, n - k + 1) - 1) END AS s
    FROM flows, rates
) GROUP BY k
