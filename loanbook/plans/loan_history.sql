SELECT * FROM loan_months WHERE baseloanid = 323206 ORDER BY date, loanid
