-- Each date beside the last day of the month before, account by account.
WITH p AS (
    SELECT loanid, date, COALESCE(balance, 0) AS balance, upper(rtrim(closure_type)) AS code
    FROM curated_tape WHERE productid = 6
), days AS (
    SELECT DISTINCT date, last_day(date - INTERVAL 1 MONTH) AS earlier FROM p
), then_rows AS (
    SELECT days.date, p.loanid, p.balance FROM days JOIN p ON p.date = days.earlier
), both_rows AS (
    SELECT COALESCE(n.date, t.date) AS date, n.balance AS now, t.balance AS earlier, n.code
    FROM p n FULL JOIN then_rows t ON n.date = t.date AND n.loanid = t.loanid
)
SELECT date,
    CAST(COALESCE(sum(earlier), 0) AS DECIMAL(38,2)) AS opening_balance,
    CAST(COALESCE(sum(now) FILTER (earlier IS NULL), 0) AS DECIMAL(38,2)) AS entered,
    CAST(COALESCE(sum(earlier) FILTER (now IS NULL), 0) AS DECIMAL(38,2)) AS missing,
    CAST(COALESCE(sum(earlier - now) FILTER (code IN ('85 ESTINTA PER SURROGA', '90 ESTINTA', '91 ESTINTA ANT.')), 0) AS DECIMAL(38,2)) AS redeemed,
    CAST(COALESCE(sum(earlier - now) FILTER (code = '92 SOFFERENZA'), 0) AS DECIMAL(38,2)) AS charged_off,
    CAST(COALESCE(sum(earlier - now) FILTER (code IS NULL OR code NOT IN ('85 ESTINTA PER SURROGA', '90 ESTINTA', '91 ESTINTA ANT.', '92 SOFFERENZA')), 0) AS DECIMAL(38,2)) AS amortised,
    CAST(COALESCE(sum(now), 0) AS DECIMAL(38,2)) AS closing_balance
FROM both_rows GROUP BY date
