WITH t AS (
    SELECT loanid, date, COALESCE(dpd > 0, false) AS arr, 12 * year(date) + month(date) AS mi FROM curated_tape
),
s AS (
    SELECT *, CASE WHEN arr AND NOT COALESCE(lag(arr) OVER w AND mi - lag(mi) OVER w = 1, false) THEN 1 ELSE 0 END AS start
    FROM t WINDOW w AS (PARTITION BY loanid ORDER BY date)
),
g AS (SELECT *, sum(start) OVER (PARTITION BY loanid ORDER BY date) AS run FROM s),
runs AS (
    SELECT loanid, run, count(*) AS len, min(date) AS run_start, max(date) AS run_end
    FROM g WHERE arr GROUP BY loanid, run
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY loanid ORDER BY len DESC, run_start) AS rn,
        count(*) OVER (PARTITION BY loanid) AS n_runs
    FROM runs
)
SELECT loanid, CAST(len AS INTEGER) AS longest_run_months, run_start, run_end, CAST(n_runs AS INTEGER) AS n_runs
FROM ranked WHERE rn = 1
