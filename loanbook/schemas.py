"""Explicit schemas of every input and of the typed tape.

Nothing in the library infers a schema from values.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(12, 6)
SUM = T.DecimalType(38, 2)

# The 29 delivered fields of the monthly tape, in file order, then the four
# parts of the loan ID added by cleaning.
TAPE_FIELDS: list[tuple[str, T.DataType]] = [
    ("date", T.DateType()),
    ("loanid", T.StringType()),
    ("loanid_old", T.StringType()),
    ("intratetype", T.StringType()),
    ("totalrate", RATE),
    ("baserate", RATE),
    ("intratedes", T.StringType()),
    ("intrateprod", T.StringType()),
    ("optionexer", T.StringType()),
    ("balance", MONEY),
    ("drawdown", MONEY),
    ("technicalbalance", MONEY),
    ("arrears", MONEY),
    ("dpd", T.IntegerType()),
    ("principal_due", MONEY),
    ("interest_due", MONEY),
    ("principal_received", MONEY),
    ("interest_received", MONEY),
    ("oneoffpayment", MONEY),
    ("oneoffpayment_type", T.IntegerType()),
    ("otherdue", MONEY),
    ("otherdue_received", MONEY),
    ("writeoff", MONEY),
    ("npl_flag", T.StringType()),
    ("closure_type", T.StringType()),
    ("unsecured_flag", T.StringType()),
    ("sold_flag", T.StringType()),
    ("loanstatus", T.StringType()),
    ("loanclosedate", T.DateType()),
]
ID_PART_FIELDS: list[tuple[str, T.DataType]] = [
    ("productid", T.IntegerType()),
    ("branchid", T.IntegerType()),
    ("baseloanid", T.LongType()),
    ("subaccount", T.IntegerType()),
]
TAPE = T.StructType([T.StructField(n, t) for n, t in TAPE_FIELDS + ID_PART_FIELDS])
TAPE_COLUMNS = [f.name for f in TAPE.fields]
DELIVERED_COLUMNS = [n for n, _ in TAPE_FIELDS]

# Columns of the investor payment-history extract, in the agreed order.
EXTRACT_COLUMNS = [
    "date",
    "baseloanid",
    "loanid",
    "loanid_old",
    "intratetype",
    "totalrate",
    "baserate",
    "intratedes",
    "balance",
    "drawdown",
    "arrears",
    "dpd",
    "principal_due",
    "interest_due",
    "otherdue",
    "principal_received",
    "interest_received",
    "otherdue_received",
    "oneoffpayment",
    "writeoff",
    "npl_flag",
    "closure_type",
    "loanclosedate",
]
EXTRACT = T.StructType([TAPE[c] for c in EXTRACT_COLUMNS])

DELIVERIES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

STATIC_RAW_COLUMNS = [
    "loan_id_current",
    "loan_id_historical",
    "origination_date",
    "maturity_date",
    "purpose",
    "original_ltv",
    "original_principal_balance",
    "product",
    "currency",
    "interest_rate_type",
    "amortisation_type",
    "optionality",
    "chf_loan_flag",
    "property_region",
    "loan_status",
]
STATIC_RAW = T.StructType([T.StructField(c, T.StringType()) for c in STATIC_RAW_COLUMNS])

STATIC = T.StructType(
    [
        T.StructField("loanid", T.StringType()),
        T.StructField("loanid_old", T.StringType()),
        T.StructField("origination_date", T.DateType()),
        T.StructField("maturity_date", T.DateType()),
        T.StructField("purpose", T.StringType()),
        T.StructField("original_ltv", RATE),
        T.StructField("original_balance", MONEY),
    ]
    + [T.StructField(c, T.StringType()) for c in STATIC_RAW_COLUMNS[7:]]
    + [T.StructField(n, t) for n, t in ID_PART_FIELDS]
    + [T.StructField(n + "_old", t) for n, t in ID_PART_FIELDS]
)

COHORTS = T.StructType(
    [
        T.StructField("baseloanid", T.LongType()),
        T.StructField("origination_date", T.DateType()),
        T.StructField("origination_quarter", T.StringType()),
        T.StructField("chf_loan", T.IntegerType()),
        T.StructField("original_balance", MONEY),
    ]
)
EXCLUSIONS = T.StructType(
    [T.StructField("baseloanid", T.LongType()), T.StructField("criteria", T.StringType())]
)
OPTIONS = T.StructType(
    [T.StructField("loan_id", T.LongType()), T.StructField("option_flag", T.StringType())]
)
LIVE_PERIMETER = T.StructType(
    [
        T.StructField("book_category", T.StringType()),
        T.StructField("origination_quarter", T.StringType()),
        T.StructField("total_exposure", MONEY),
    ]
)
PERIMETER = T.StructType([T.StructField("baseloanid", T.LongType())])

TABLES: dict[str, T.StructType] = {
    "loan_months": TAPE,
    "tape_deliveries": DELIVERIES,
    "static_tape": STATIC_RAW,
    "cohort_dates": COHORTS,
    "exclusion_criteria": EXCLUSIONS,
    "live_option": OPTIONS,
    "live_perimeter": LIVE_PERIMETER,
    "lp_mar23": PERIMETER,
}
