SELECT baseloanid, date, count(DISTINCT loanid) AS n_accounts
FROM curated_tape GROUP BY baseloanid, date HAVING count(DISTINCT loanid) >= 2
