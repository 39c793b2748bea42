WITH e AS (
    SELECT d.default_date, d.ead, d.recoveries
    FROM default_events d
    JOIN (SELECT DISTINCT loanid FROM curated_tape WHERE productid = 6) p ON p.loanid = d.loanid
    WHERE d.ead IS NOT NULL
        AND d.baseloanid NOT IN (SELECT baseloanid FROM exclusion_criteria WHERE upper(rtrim(criteria)) = 'SOLD' AND baseloanid IS NOT NULL)
)
SELECT CAST(year(default_date) AS VARCHAR) || 'Q' || CAST(quarter(default_date) AS VARCHAR) AS default_quarter,
    count(*) AS n_defaults, CAST(sum(ead) AS DECIMAL(38,2)) AS total_ead, CAST(sum(recoveries) AS DECIMAL(38,2)) AS total_recoveries,
    CASE WHEN sum(ead) <> 0 THEN CAST(sum(ead) - sum(recoveries) AS DOUBLE) / CAST(sum(ead) AS DOUBLE) END AS loss_severity
FROM e GROUP BY 1
