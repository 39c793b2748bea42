WITH s AS (
    SELECT *, upper(rtrim(closure_type)) AS code,
        lag(balance) OVER w AS prev_balance,
        lag(arrears) OVER w AS prev_arrears,
        lag(dpd) OVER w AS prev_dpd
    FROM curated_tape
    WINDOW w AS (PARTITION BY baseloanid ORDER BY date, loanid)
)
SELECT loanid, date, baseloanid,
    CASE WHEN code = '92 SOFFERENZA' THEN 'Charged-off'
         WHEN code IN ('91 ESTINTA ANT.', '85 ESTINTA PER SURROGA') THEN 'Early-Redemption'
         WHEN code = '90 ESTINTA' THEN 'Closed'
         ELSE CASE WHEN dpd = 0 THEN 'Performing' WHEN dpd < 31 THEN '1-30 Days in Arrears' WHEN dpd < 61 THEN '31-60 Days in Arrears' WHEN dpd < 91 THEN '61-90 Days in Arrears' WHEN dpd < 181 THEN '90-180 Days in Arrears' WHEN dpd < 361 THEN '180-360 Days in Arrears' WHEN dpd > 360 THEN '360+ Days in Arrears' ELSE 'N/A' END END AS bucket,
    CASE WHEN code = '92 SOFFERENZA' THEN 'Charged-off' ELSE CASE WHEN dpd = 0 THEN 'Performing' WHEN dpd < 31 THEN '1-30 Days in Arrears' WHEN dpd < 61 THEN '31-60 Days in Arrears' WHEN dpd < 91 THEN '61-90 Days in Arrears' WHEN dpd < 181 THEN '90-180 Days in Arrears' WHEN dpd < 361 THEN '180-360 Days in Arrears' WHEN dpd > 360 THEN '360+ Days in Arrears' ELSE 'N/A' END END AS arrears_bucket,
    CASE WHEN code = '92 SOFFERENZA' THEN principal_received ELSE balance END AS upb,
    prev_balance, prev_arrears,
    CASE WHEN prev_dpd = 0 THEN 'Performing' WHEN prev_dpd < 31 THEN '1-30 Days in Arrears' WHEN prev_dpd < 61 THEN '31-60 Days in Arrears' WHEN prev_dpd < 91 THEN '61-90 Days in Arrears' WHEN prev_dpd < 181 THEN '90-180 Days in Arrears' WHEN prev_dpd < 361 THEN '180-360 Days in Arrears' WHEN prev_dpd > 360 THEN '360+ Days in Arrears' ELSE 'N/A' END AS bucket_som
FROM s
