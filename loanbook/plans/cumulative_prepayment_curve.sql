WITH ob AS (
    SELECT loan_type, cohort, sum(original_balance) AS cohort_original_balance
    FROM (SELECT DISTINCT loan_type, cohort, baseloanid, original_balance FROM curve_rows)
    GROUP BY loan_type, cohort
),
cum AS (
    SELECT a.loan_type, a.cohort, a.quarters_on_book,
        (SELECT sum(b.prepayment) FROM prepayment_curve b
         WHERE b.loan_type = a.loan_type AND b.cohort IS NOT DISTINCT FROM a.cohort
           AND b.quarters_on_book <= a.quarters_on_book) AS cumulative_prepayment
    FROM prepayment_curve a
)
SELECT cum.loan_type, cum.cohort, cum.quarters_on_book,
    CAST(cumulative_prepayment AS DECIMAL(38,2)) AS cumulative_prepayment,
    CAST(ob.cohort_original_balance AS DECIMAL(38,2)) AS cohort_original_balance,
    CASE WHEN ob.cohort_original_balance <> 0
         THEN CAST(cumulative_prepayment AS DOUBLE) / CAST(ob.cohort_original_balance AS DOUBLE) END AS cumulative_prepayment_rate
FROM cum LEFT JOIN ob ON cum.loan_type = ob.loan_type AND cum.cohort IS NOT DISTINCT FROM ob.cohort
