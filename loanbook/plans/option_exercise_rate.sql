SELECT yr_month,
    CAST(sum(som_balance) AS DECIMAL(38,2)) AS total_balance,
    CAST(COALESCE(sum(som_balance) FILTER (WHERE previous_rate_type IS NOT NULL AND previous_rate_type <> rate_type), 0) AS DECIMAL(38,2)) AS switched_balance,
    CASE WHEN sum(som_balance) <> 0 THEN
        CAST(COALESCE(sum(som_balance) FILTER (WHERE previous_rate_type IS NOT NULL AND previous_rate_type <> rate_type), 0) AS DOUBLE)
        / CAST(sum(som_balance) AS DOUBLE) END AS switch_share,
    CAST(sum(rate_remains_same) AS BIGINT) AS rows_same_rate
FROM option_exercise GROUP BY yr_month
