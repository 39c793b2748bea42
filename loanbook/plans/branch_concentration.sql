WITH b AS (
    SELECT branchid, sum(balance) AS balance, count(*) AS n_accounts
    FROM curated_tape WHERE date = DATE '2023-05-31' AND productid = 6 AND balance IS NOT NULL
    GROUP BY branchid
),
r AS (
    SELECT *, row_number() OVER (ORDER BY balance DESC, branchid) AS rank, sum(balance) OVER () AS total FROM b
)
SELECT CAST(rank AS INTEGER) AS rank, branchid, CAST(balance AS DECIMAL(38,2)) AS balance, n_accounts,
    CAST(balance AS DOUBLE) / CAST(total AS DOUBLE) AS share
FROM r WHERE rank <= 10
