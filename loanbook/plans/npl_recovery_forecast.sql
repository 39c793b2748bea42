WITH t AS (
    SELECT loanid, date, upper(rtrim(closure_type)) = '92 SOFFERENZA' AS co,
        lag(balance + arrears) OVER (PARTITION BY loanid ORDER BY date) AS previous,
        COALESCE(principal_received, 0) + COALESCE(interest_received, 0) + COALESCE(otherdue_received, 0) + COALESCE(oneoffpayment, 0) AS cash
    FROM curated_tape
    WHERE productid = 6 AND date <= DATE '2023-05-31'
        AND baseloanid NOT IN (SELECT baseloanid FROM exclusion_criteria WHERE upper(rtrim(criteria)) = 'SOLD' AND baseloanid IS NOT NULL)
), firsts AS (
    SELECT loanid, min(date) AS day FROM t WHERE co GROUP BY loanid
), defaulted AS (
    SELECT f.loanid, f.day, t.previous AS ead, 12 * (2023 - year(f.day)) + 5 - month(f.day) AS age
    FROM firsts f JOIN t ON t.loanid = f.loanid AND t.date = f.day WHERE t.previous IS NOT NULL
), cash AS (
    SELECT 12 * (year(t.date) - year(d.day)) + month(t.date) - month(d.day) AS m, sum(t.cash) AS cash
    FROM t JOIN defaulted d ON d.loanid = t.loanid AND t.date > d.day GROUP BY m
), months AS (
    SELECT CAST(unnest(range(1, (SELECT COALESCE(max(age), 0) FROM defaulted) + 1)) AS INTEGER) AS m
), rates AS (
    SELECT m, COALESCE((SELECT CAST(c.cash AS DOUBLE) FROM cash c WHERE c.m = months.m), 0)
        / nullif((SELECT CAST(sum(ead) AS DOUBLE) FROM defaulted WHERE age >= months.m), 0) AS rate
    FROM months
)
SELECT k.m AS month_ahead,
    CAST(COALESCE(sum(d.ead) FILTER (d.age + k.m <= (SELECT max(m) FROM months)), 0) AS DECIMAL(38,2)) AS open_ead,
    COALESCE(sum(CAST(d.ead AS DOUBLE) * r.rate), 0) AS expected_recoveries
FROM months k CROSS JOIN defaulted d LEFT JOIN rates r ON r.m = d.age + k.m
GROUP BY k.m
