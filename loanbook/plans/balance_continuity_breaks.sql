WITH t AS (
    SELECT loanid, date, balance, drawdown, principal_due, oneoffpayment,
        COALESCE(upper(rtrim(closure_type)) = '92 SOFFERENZA', false) AS co
    FROM curated_tape
),
p AS (
    SELECT c.loanid, c.date, prev.balance AS previous_balance, c.balance,
        prev.balance + c.drawdown - c.principal_due - c.oneoffpayment AS raw
    FROM t c JOIN t prev ON prev.loanid = c.loanid AND prev.date = CAST(last_day(c.date - INTERVAL 1 MONTH) AS DATE)
    WHERE NOT c.co AND NOT prev.co
),
e AS (SELECT *, CASE WHEN raw < 0 THEN 0 ELSE raw END AS expected FROM p)
SELECT loanid, date, previous_balance, balance, CAST(expected AS DECIMAL(38,2)) AS expected_balance, CAST(balance - expected AS DECIMAL(38,2)) AS difference
FROM e WHERE balance IS NULL OR expected IS NULL OR balance <> expected
