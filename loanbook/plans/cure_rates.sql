WITH r AS (
    SELECT * FROM roll_rate
    WHERE bucket_som IN ('1-30 Days in Arrears', '31-60 Days in Arrears', '61-90 Days in Arrears',
                         '90-180 Days in Arrears', '180-360 Days in Arrears', '360+ Days in Arrears')
),
g AS (
    SELECT date, loan_type, bucket_som,
        sum(n_loans) AS loans_from,
        COALESCE(sum(n_loans) FILTER (WHERE bucket = 'Performing'), 0) AS loans_cured,
        max(som_total_balance) FILTER (WHERE bucket = 'Performing') AS cured_balance,
        sum(som_total_balance) AS from_balance
    FROM r GROUP BY date, loan_type, bucket_som
)
SELECT date, loan_type, bucket_som, CAST(loans_from AS BIGINT) AS loans_from, CAST(loans_cured AS BIGINT) AS loans_cured,
    CASE WHEN loans_from <> 0 THEN CAST(loans_cured AS DOUBLE) / CAST(loans_from AS DOUBLE) END AS cure_rate,
    CASE WHEN from_balance <> 0 THEN CAST(cured_balance AS DOUBLE) / CAST(from_balance AS DOUBLE) END AS balance_cure_rate
FROM g
