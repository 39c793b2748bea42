"""Code lists, date cuts and other literals that define the book's analyses.

Every report reads its parameters from a frozen :class:`BookConfig`, so a
different bank or a different cut-off is a new config object, not a code
change.  Codes are compared after upper-casing and removing trailing spaces,
so all values here are written in upper case.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Closure codes of the bank's loan system.
OPENED = "05 CONTR. APERTO"
CLOSING = "08 PREDISP. CHIUSURA"
LIVE = "10 IN ESSERE"
REFINANCED = "85 ESTINTA PER SURROGA"
REPAID = "90 ESTINTA"
REPAID_EARLY = "91 ESTINTA ANT."
CHARGED_OFF = "92 SOFFERENZA"

# Closure codes under which receipts are real cash (any other code books them
# as accounting entries).
CASH_CODES = (OPENED, CLOSING, LIVE, REFINANCED, REPAID, REPAID_EARLY)
# Closure codes of a live, performing contract.
LIVE_CODES = (OPENED, CLOSING, LIVE)
# Every closure code the analyses know.
KNOWN_CLOSURE_CODES = CASH_CODES + (CHARGED_OFF,)

# Rate index names (intratedes) of CHF-linked loans.
CHF_INDEX = ("FS ITABOR CHF 6 MESI", "SARON COMP. 3 MESI", "CH LIBOR CHF 6 MESI")
# Rate-type codes (intratetype) of fixed-rate products.
FIXED_RATE_TYPES = ("FISSO 10 ANNI (RIN)", "FISSO 5 ANNI", "TASSO FISSO")
# Rate-type codes of floating-rate products.
VARIABLE_RATE_TYPES = (
    "BW VAR CON RIC CAPIT",
    "MCQ RATA FIX DUR VAR",
    "MCQ VAR CON RIC CAP.",
    "RATA FIX - DURATAVAR",
    "TASSO VARIABILE",
    "VAR CON RIC CAP CERT",
    "VAR CON RIC CAPITALE",
)
# Rate-type code of the deferred-adjustment product.
DEFERRED_RATE_TYPES = ("CONGUAGLIO POSTICIP.",)
KNOWN_RATE_TYPES = FIXED_RATE_TYPES + DEFERRED_RATE_TYPES + VARIABLE_RATE_TYPES

# Labels of the days-past-due ladder, in ladder order, then the label of a
# missing DPD.
PERFORMING = "Performing"
DPD_LADDER = (
    (0, PERFORMING),  # exactly 0
    (31, "1-30 Days in Arrears"),  # below 31, negatives included
    (61, "31-60 Days in Arrears"),
    (91, "61-90 Days in Arrears"),
    (181, "90-180 Days in Arrears"),
    (361, "180-360 Days in Arrears"),
)
OVER_360 = "360+ Days in Arrears"
NO_DPD = "N/A"
ARREARS_LABELS = tuple(label for _, label in DPD_LADDER[1:]) + (OVER_360,)
LADDER_LABELS = (PERFORMING,) + ARREARS_LABELS + (NO_DPD,)

# End-of-month states that are not DPD buckets.
STATE_CHARGED_OFF = "Charged-off"
STATE_EARLY_REDEMPTION = "Early-Redemption"
STATE_CLOSED = "Closed"
ROLL_STATES = LADDER_LABELS + (STATE_CHARGED_OFF, STATE_EARLY_REDEMPTION, STATE_CLOSED)

# Fixed-versus-floating labels.
FIXED_RATE = "Fixed_Rate"
VARIABLE_RATE = "Variable_Rate"

# Loan types.
LOAN_TYPE_CHF = "CHF"
LOAN_TYPE_PL = "PL"

# Exclusion reason of sold loans.
SOLD = "SOLD"


def _d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


@dataclass(frozen=True)
class BookConfig:
    """Parameters of one loan book.

    The defaults describe the residential book analysed in the investor pack:
    product 6, sub-accounts 0 and 1, history from July 2012.
    """

    product: int = 6
    subaccounts: tuple[int, ...] = (0, 1)
    history_start: dt.date = _d("2012-07-31")
    # Legacy loans dropped from the cohort curves: old-ID product codes
    # (characters 5-7) and an ID fragment that may occur in either ID.
    legacy_old_products: tuple[str, ...] = ("007", "021")
    legacy_id_fragment: str = "006-00446"
    # Reporting cuts, each applied strictly after the date.
    curve_after: dt.date = _d("2012-10-01")
    roll_after: dt.date = _d("2012-10-31")
    arrears_after: dt.date = _d("2012-08-30")
    # Snapshot dates.
    perimeter_as_of: dt.date = _d("2023-03-31")
    extract_after: dt.date = _d("2023-03-31")
    cutoff: dt.date = _d("2023-05-31")
    history_loan: int = 323206


DEFAULT = BookConfig()
