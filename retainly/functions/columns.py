"""Column-level rules: parsing, recoding, bucketing and loan arithmetic.

All of these are native Spark expressions, so they stay inside whole-stage
code generation; none of them calls Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent. Surrounding white space is allowed.
PLAIN_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
BLANK = r"^\s*$"

# Tenure groups, right-closed (lo, hi], labelled with ASCII hyphens.
TENURE_GROUPS = [(0, 12, "0-12"), (12, 24, "13-24"), (24, 48, "25-48"), (48, 72, "49-72")]

# Monthly charge bands, left-closed at these upper edges, labelled with
# en dashes (U+2013); anything that fails every test is the top band.
CHARGE_BANDS = [(20, "<20"), (40, "20–39"), (60, "40–59"), (80, "60–79"), (100, "80–99")]
TOP_CHARGE_BAND = "100+"

# Contract and payment-method merges.
CONTRACT_KIND = {"Month-to-month": "Monthly", "One year": "Term", "Two year": "Term"}
PAYMENT_KIND = {
    "Bank transfer (automatic)": "Automatic",
    "Credit card (automatic)": "Automatic",
    "Mailed check": "Manual",
    "Electronic check": "Manual",
}

# Ages of held payments in days, closed ranges (lo, hi); the last is open.
PAYMENT_AGE_BUCKETS = [(0, 30, "0-30 days"), (31, 60, "31-60 days"), (61, 90, "61-90 days"),
                       (91, 180, "91-180 days"), (181, None, "181+ days")]
FUTURE_DATED = "future-dated"
UNDATED = "undated"

# Standard spellings of the subscriber export's labels.
YES_NO_LABELS = ["Yes", "No"]
GENDERS = ["Female", "Male"]
INTERNET_SERVICES = ["DSL", "Fiber optic", "No"]

YES_NO = {"Yes": 1, "No": 0}
# For exports that write the senior flag as 0/1 as well.
SENIOR_FLAG = {"Yes": 1, "No": 0, "1": 1, "0": 0}
SENIOR_LABEL = {"1": "Yes", "0": "No", "Yes": "Yes", "No": "No"}


def is_plain_number(col: Column) -> Column:
    """True when the text is a plain decimal number; NULL stays NULL."""
    return col.rlike(PLAIN_NUMBER)


def to_number(col: Column) -> Column:
    """Parses a plain decimal number to double; anything else is NULL.

    The pattern check comes first because a bare cast would also accept
    spellings such as ``NaN``, ``1d`` or ``0x1p3``.
    """
    stripped = F.regexp_replace(col, r"^\s+|\s+$", "")
    return F.when(is_plain_number(col), stripped.cast("double"))


def nan_to_null(col: Column) -> Column:
    return F.when(~F.isnan(col), col)


def map_exact(col: Column, mapping: dict, default: Column | None = None) -> Column:
    """Recodes through a literal dictionary; unmatched values become NULL
    (or ``default``)."""
    out = None
    for key, value in mapping.items():
        cond = col == F.lit(key)
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return out if default is None else out.otherwise(default)


def folded(col: Column) -> Column:
    """Text without surrounding white space and in lower case, to compare by."""
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def standard_label(col: Column, labels: list[str], aliases: dict[str, str] | None = None) -> Column:
    """The label that equals ``col`` but for case and surrounding white space,
    in its standard spelling; anything else is NULL. ``aliases`` maps further
    spellings to labels."""
    return map_exact(folded(col), {label.lower(): label for label in labels} | (aliases or {}))


def months_apart(later: Column, earlier: Column) -> Column:
    """Difference of two dates in calendar months, whatever their days."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def yes_no_flag(col: Column) -> Column:
    """Exactly 'Yes' -> 1, 'No' -> 0, anything else NULL."""
    return map_exact(col, YES_NO).cast("int")


def senior_category(col: Column) -> Column:
    """Raw senior flag to a Yes/No category: '1'/'Yes' -> 'Yes', '0'/'No' -> 'No'."""
    return map_exact(col, SENIOR_LABEL)


def tenure_group(tenure: Column) -> Column:
    """Right-closed tenure buckets; 0, above 72 or NULL get no group."""
    out = None
    for lo, hi, label in TENURE_GROUPS:
        cond = (tenure > lo) & (tenure <= hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def charge_band(charges: Column) -> Column:
    """Left-closed monthly-charge bands; NULL and NaN fall to the top band."""
    out = None
    for hi, label in CHARGE_BANDS:
        cond = charges < hi
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(TOP_CHARGE_BAND))


def charge_band_order(charges: Column) -> Column:
    """Sort position 1..6 of :func:`charge_band`."""
    out = None
    for i, (hi, _label) in enumerate(CHARGE_BANDS, start=1):
        cond = charges < hi
        out = F.when(cond, F.lit(i)) if out is None else out.when(cond, F.lit(i))
    return out.otherwise(F.lit(len(CHARGE_BANDS) + 1)).cast("int")


def payment_age_buckets() -> list[tuple[int, str, Column]]:
    """(sort position, label, condition on ``age_days``) for every age
    bucket: future-dated first, then the ranges, undated last. Every age,
    NULL included, meets exactly one condition."""
    age = F.col("age_days")
    out = [(0, FUTURE_DATED, age < 0)]
    for i, (lo, hi, label) in enumerate(PAYMENT_AGE_BUCKETS, start=1):
        out.append((i, label, (age >= lo) if hi is None else age.between(lo, hi)))
    out.append((len(PAYMENT_AGE_BUCKETS) + 1, UNDATED, age.isNull()))
    return out


def net_due(amount: str = "amount_to_pay", discount: str = "discount") -> Column:
    """Amount owed after discount; a NULL discount makes it NULL."""
    return F.col(amount) - F.col(discount)


def value_day(paid_at: str = "paid_at", created_at: str = "created_at") -> Column:
    """The day a payment counts for: its value date, else its recording day."""
    return F.coalesce(F.col(paid_at), F.to_date(F.col(created_at)))


def event_time(paid_at: str = "paid_at", created_at: str = "created_at") -> Column:
    """A payment's event time: value date at midnight, else its recording time."""
    return F.coalesce(F.col(paid_at).cast("timestamp_ntz"), F.col(created_at))


def as_of_date(as_of: str | dt.date | dt.datetime | None) -> Column:
    """The reporting date that ends an open loan; today when not pinned."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of[:10])
    elif isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    return F.lit(as_of)


def money(col: Column) -> Column:
    """Sums and differences of money are reported as decimal(38,2)."""
    return col.cast("decimal(38,2)")


UUID_LOWER = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def is_lower_uuid(col: Column) -> Column:
    return col.rlike(UUID_LOWER)
