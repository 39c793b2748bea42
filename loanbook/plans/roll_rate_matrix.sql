SELECT date, loan_type, bucket_som, bucket, som_total_balance,
    CASE WHEN sum(som_total_balance) OVER (PARTITION BY date, loan_type, bucket_som) <> 0
         THEN CAST(som_total_balance AS DOUBLE)
              / CAST(sum(som_total_balance) OVER (PARTITION BY date, loan_type, bucket_som) AS DOUBLE) END AS share
FROM roll_rate
