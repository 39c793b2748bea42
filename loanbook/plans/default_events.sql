WITH t AS (
    SELECT *, lag(balance + arrears) OVER (PARTITION BY loanid ORDER BY date) AS prev_eom
    FROM curated_tape
),
d AS (
    SELECT loanid, baseloanid, min(date) AS default_date
    FROM t WHERE upper(rtrim(closure_type)) = '92 SOFFERENZA' GROUP BY loanid, baseloanid
)
SELECT d.loanid, d.baseloanid, d.default_date,
    CAST((SELECT t.prev_eom FROM t WHERE t.loanid = d.loanid AND t.date = d.default_date) AS DECIMAL(38,2)) AS ead,
    CAST(12 * (year(d.default_date) - year(c.origination_date)) + month(d.default_date) - month(c.origination_date) AS INTEGER) AS months_from_origination,
    CAST(COALESCE((SELECT sum(COALESCE(principal_received, 0) + COALESCE(interest_received, 0) + COALESCE(otherdue_received, 0) + COALESCE(oneoffpayment, 0)) FROM t WHERE t.loanid = d.loanid AND t.date > d.default_date), 0) AS DECIMAL(38,2)) AS recoveries,
    (SELECT count(*) FROM t WHERE t.loanid = d.loanid AND t.date > d.default_date) AS rows_after_default
FROM d LEFT JOIN cohorts_once c ON d.baseloanid = c.baseloanid
