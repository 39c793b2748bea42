SELECT loan_type, cohort,
    max(CASE WHEN quarters_on_book = 0 THEN cpr END) AS q0,
    max(CASE WHEN quarters_on_book = 1 THEN cpr END) AS q1,
    max(CASE WHEN quarters_on_book = 2 THEN cpr END) AS q2,
    max(CASE WHEN quarters_on_book = 3 THEN cpr END) AS q3,
    max(CASE WHEN quarters_on_book = 4 THEN cpr END) AS q4,
    max(CASE WHEN quarters_on_book = 5 THEN cpr END) AS q5,
    max(CASE WHEN quarters_on_book = 6 THEN cpr END) AS q6,
    max(CASE WHEN quarters_on_book = 7 THEN cpr END) AS q7,
    max(CASE WHEN quarters_on_book = 8 THEN cpr END) AS q8,
    max(CASE WHEN quarters_on_book = 9 THEN cpr END) AS q9,
    max(CASE WHEN quarters_on_book = 10 THEN cpr END) AS q10,
    max(CASE WHEN quarters_on_book = 11 THEN cpr END) AS q11,
    max(CASE WHEN quarters_on_book = 12 THEN cpr END) AS q12,
    max(CASE WHEN quarters_on_book = 13 THEN cpr END) AS q13,
    max(CASE WHEN quarters_on_book = 14 THEN cpr END) AS q14,
    max(CASE WHEN quarters_on_book = 15 THEN cpr END) AS q15,
    max(CASE WHEN quarters_on_book = 16 THEN cpr END) AS q16,
    max(CASE WHEN quarters_on_book = 17 THEN cpr END) AS q17,
    max(CASE WHEN quarters_on_book = 18 THEN cpr END) AS q18,
    max(CASE WHEN quarters_on_book = 19 THEN cpr END) AS q19,
    max(CASE WHEN quarters_on_book = 20 THEN cpr END) AS q20,
    max(CASE WHEN quarters_on_book = 21 THEN cpr END) AS q21,
    max(CASE WHEN quarters_on_book = 22 THEN cpr END) AS q22,
    max(CASE WHEN quarters_on_book = 23 THEN cpr END) AS q23,
    max(CASE WHEN quarters_on_book = 24 THEN cpr END) AS q24,
    max(CASE WHEN quarters_on_book = 25 THEN cpr END) AS q25,
    max(CASE WHEN quarters_on_book = 26 THEN cpr END) AS q26,
    max(CASE WHEN quarters_on_book = 27 THEN cpr END) AS q27,
    max(CASE WHEN quarters_on_book = 28 THEN cpr END) AS q28,
    max(CASE WHEN quarters_on_book = 29 THEN cpr END) AS q29,
    max(CASE WHEN quarters_on_book = 30 THEN cpr END) AS q30,
    max(CASE WHEN quarters_on_book = 31 THEN cpr END) AS q31,
    max(CASE WHEN quarters_on_book = 32 THEN cpr END) AS q32,
    max(CASE WHEN quarters_on_book = 33 THEN cpr END) AS q33,
    max(CASE WHEN quarters_on_book = 34 THEN cpr END) AS q34,
    max(CASE WHEN quarters_on_book = 35 THEN cpr END) AS q35,
    max(CASE WHEN quarters_on_book = 36 THEN cpr END) AS q36,
    max(CASE WHEN quarters_on_book = 37 THEN cpr END) AS q37,
    max(CASE WHEN quarters_on_book = 38 THEN cpr END) AS q38,
    max(CASE WHEN quarters_on_book = 39 THEN cpr END) AS q39,
    max(CASE WHEN quarters_on_book = 40 THEN cpr END) AS q40
FROM cpr_curve
GROUP BY loan_type, cohort
