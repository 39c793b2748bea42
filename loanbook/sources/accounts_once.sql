-- The cleaned static file counted once per account; differing rows count as absent.
WITH s AS (
    SELECT nullif(regexp_replace(COLUMNS(*), '^\s+|\s+$', '', 'g'), '') AS "\0" FROM static_tape
), typed AS (
    SELECT * REPLACE (
            CAST(CASE WHEN regexp_full_match(origination_date, '[0-9]{8}') THEN try_strptime(origination_date, '%Y%m%d') END AS DATE) AS origination_date,
            CAST(CASE WHEN regexp_full_match(maturity_date, '[0-9]{8}') THEN try_strptime(maturity_date, '%Y%m%d') END AS DATE) AS maturity_date,
            CAST(replace(ltrim(original_ltv, '+'), ',', '.') AS DECIMAL(12,6)) AS original_ltv,
            CAST(replace(ltrim(original_principal_balance, '+'), ',', '.') AS DECIMAL(18,2)) AS original_principal_balance
        ),
        TRY_CAST(split_part(loan_id_current, '-', 4) AS BIGINT) AS baseloanid
    FROM s WHERE loan_id_current IS NOT NULL
)
SELECT * EXCLUDE (n_versions) FROM (
    SELECT *, count(*) OVER (PARTITION BY loan_id_current) AS n_versions FROM (SELECT DISTINCT * FROM typed)
) WHERE n_versions = 1
