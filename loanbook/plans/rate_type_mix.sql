WITH g AS (
    SELECT date, loan_type, sum(principal_balance) AS total_balance,
        sum(principal_balance) FILTER (WHERE int_rate_type = 'Fixed_Rate') AS f,
        count(*) FILTER (WHERE int_rate_type = 'Fixed_Rate') AS nf,
        sum(principal_balance) FILTER (WHERE int_rate_type = 'Variable_Rate') AS v,
        count(*) FILTER (WHERE int_rate_type = 'Variable_Rate') AS nv,
        sum(principal_balance) FILTER (WHERE int_rate_type IS NULL) AS u,
        count(*) FILTER (WHERE int_rate_type IS NULL) AS nu
    FROM prepayment_by_rate_type GROUP BY date, loan_type
)
SELECT date, loan_type, CAST(total_balance AS DECIMAL(38,2)) AS total_balance,
    CASE WHEN total_balance <> 0 THEN CASE WHEN nf = 0 THEN 0.0 ELSE CAST(f AS DOUBLE) END / CAST(total_balance AS DOUBLE) END AS fixed_share,
    CASE WHEN total_balance <> 0 THEN CASE WHEN nv = 0 THEN 0.0 ELSE CAST(v AS DOUBLE) END / CAST(total_balance AS DOUBLE) END AS variable_share,
    CASE WHEN total_balance <> 0 THEN CASE WHEN nu = 0 THEN 0.0 ELSE CAST(u AS DOUBLE) END / CAST(total_balance AS DOUBLE) END AS unclassified_share
FROM g
