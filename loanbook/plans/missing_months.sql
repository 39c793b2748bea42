WITH d AS (SELECT DISTINCT loanid, date FROM loan_months),
b AS (SELECT loanid, min(date) AS lo, max(date) AS hi FROM d GROUP BY loanid),
g AS (
    SELECT loanid, lo, hi,
        CAST(last_day(unnest(generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP),
                                             CAST(date_trunc('month', hi) AS TIMESTAMP), INTERVAL 1 MONTH))) AS DATE) AS me
    FROM b
)
SELECT g.loanid, g.me AS missing_date
FROM g
WHERE g.me > g.lo AND g.me < g.hi
  AND NOT EXISTS (SELECT 1 FROM d WHERE d.loanid = g.loanid AND d.date = g.me)
