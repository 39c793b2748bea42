WITH t AS (
    SELECT *, lag(balance + arrears) OVER (PARTITION BY loanid ORDER BY date) AS prev_eom
    FROM curated_tape
    WHERE productid = 6 AND baseloanid NOT IN (SELECT baseloanid FROM exclusion_criteria WHERE upper(rtrim(criteria)) = 'SOLD')
),
d AS (
    SELECT loanid, min(date) AS default_date FROM t
    WHERE upper(rtrim(closure_type)) = '92 SOFFERENZA' GROUP BY loanid
),
a AS (
    SELECT d.loanid, d.default_date, t.prev_eom AS ead,
        CAST(year(d.default_date) AS VARCHAR) || 'Q' || CAST(quarter(d.default_date) AS VARCHAR) AS default_quarter
    FROM d JOIN t ON t.loanid = d.loanid AND t.date = d.default_date
    WHERE t.prev_eom IS NOT NULL
),
rec AS (
    SELECT a.default_quarter,
        12 * (year(t.date) - year(a.default_date)) + month(t.date) - month(a.default_date) AS msd,
        COALESCE(principal_received, 0) + COALESCE(interest_received, 0) + COALESCE(otherdue_received, 0) + COALESCE(oneoffpayment, 0) AS cash
    FROM a JOIN t ON t.loanid = a.loanid AND t.date > a.default_date
),
q AS (SELECT default_quarter, sum(ead) AS total_ead FROM a GROUP BY default_quarter),
grid AS (
    SELECT default_quarter, unnest(generate_series(1, max(msd))) AS m FROM rec GROUP BY default_quarter
)
SELECT grid.default_quarter, CAST(grid.m AS INTEGER) AS months_since_default,
    CAST(q.total_ead AS DECIMAL(38,2)) AS total_ead,
    CAST(COALESCE((SELECT sum(cash) FROM rec WHERE rec.default_quarter = grid.default_quarter AND rec.msd <= grid.m), 0) AS DECIMAL(38,2)) AS cumulative_recoveries,
    CASE WHEN q.total_ead <> 0 THEN
        CAST(COALESCE((SELECT sum(cash) FROM rec WHERE rec.default_quarter = grid.default_quarter AND rec.msd <= grid.m), 0) AS DOUBLE)
        / CAST(q.total_ead AS DOUBLE) END AS recovery_rate
FROM grid JOIN q ON grid.default_quarter = q.default_quarter
