SELECT date, baseloanid, loanid, loanid_old, intratetype, totalrate, baserate, intratedes, balance, drawdown, arrears, dpd, principal_due, interest_due, otherdue, principal_received, interest_received, otherdue_received, oneoffpayment, writeoff, npl_flag, closure_type, loanclosedate FROM loan_months WHERE productid = 6 AND date > DATE '2023-03-31'
