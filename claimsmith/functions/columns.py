"""Scalar expressions, all built from Spark's own functions so they stay in codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text patterns a raw field must match to be typed.
DATE_PATTERN = r"^[0-9]{8}\z"              # yyyyMMdd, eight digits
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"  # optional minus, digits, optional point and digits
INTEGER_PATTERN = r"^[0-9]+\z"             # digits only
NAN_TEXT = "NaN"                          # the one non-numeric amount accepted

# Stand-in for a NULL part of a surrogate key, so that a key is never NULL; it is the
# text the claims warehouse has always hashed for a missing part.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_valid_date(col: Column | str) -> Column:
    """NULL, or eight digits forming a real calendar day."""
    c = _c(col)
    return c.isNull() | (c.rlike(DATE_PATTERN) & F.try_to_date(c, "yyyyMMdd").isNotNull())


def is_valid_amount(col: Column | str) -> Column:
    """NULL, a plain decimal number, or the text NaN."""
    c = _c(col)
    return c.isNull() | c.rlike(AMOUNT_PATTERN) | (c == F.lit(NAN_TEXT))


def is_valid_integer(col: Column | str) -> Column:
    """NULL or digits only."""
    c = _c(col)
    return c.isNull() | c.rlike(INTEGER_PATTERN)


def parse_compact_date(col: Column | str) -> Column:
    """yyyyMMdd text to a date; NULL stays NULL, an invalid day gives NULL."""
    return F.try_to_date(_c(col), "yyyyMMdd")


def amount(col: Column | str) -> Column:
    """Money text to double, NULL kept; NaN stays NaN, negatives are kept."""
    return _c(col).try_cast("double")


def amount_or_zero(col: Column | str) -> Column:
    """Money text to double with NULL as 0."""
    return F.coalesce(amount(col), F.lit(0.0))


def integer_text(col: Column | str) -> Column:
    """Digit text to its integer value (zero padding dropped)."""
    return _c(col).try_cast("bigint")


def decode_sex(col: Column | str) -> Column:
    """Sex code with integer value 1 -> Male, 2 -> Female, anything else -> Unknown."""
    code = _c(col).try_cast("bigint")
    return (F.when(code == 1, F.lit("Male"))
            .when(code == 2, F.lit("Female"))
            .otherwise(F.lit("Unknown")))


def flag_presence(col: Column | str, present: str = "Deceased", absent: str = "Alive") -> Column:
    """One label when the raw value is present, another when it is NULL."""
    return F.when(_c(col).isNotNull(), F.lit(present)).otherwise(F.lit(absent))


def surrogate_key(*cols: Column | str, null_text: str = SURROGATE_NULL) -> Column:
    """Lower-case hex MD5 of the parts as text joined by '-', NULL parts replaced."""
    parts = [F.coalesce(_c(c).cast("string"), F.lit(null_text)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def age_at_claim(claim_date: Column | str, birth_date: Column | str) -> Column:
    """Year of the claim minus year of birth: counts year boundaries, not birthdays."""
    return (F.year(_c(claim_date)) - F.year(_c(birth_date))).cast("bigint")


def gross_claim_amount(payment: Column | str, patient_cost: Column | str) -> Column:
    """Programme payment plus the patient's own cost; third-party payments are left out."""
    return _c(payment) + _c(patient_cost)


def month_start(col: Column | str) -> Column:
    """First day of the month holding the date."""
    return F.trunc(_c(col), "month")


def period_start(col: Column | str, grain: str = "month") -> Column:
    """First day of the month, quarter or year holding the date."""
    if grain not in ("month", "quarter", "year"):
        raise ValueError(f"grain must be month, quarter or year, not {grain!r}")
    return F.trunc(_c(col), grain)


def utc_date(ts: Column | str) -> Column:
    """Calendar day (UTC) of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000)).cast("int"))


def calendar_attributes(date_col: Column | str) -> list[Column]:
    """Year, quarter, month, full month name, weekday (1 = Sunday) and day type."""
    d = _c(date_col)
    dow = F.dayofweek(d).cast("bigint")
    return [
        F.year(d).cast("bigint").alias("year"),
        F.quarter(d).cast("bigint").alias("quarter"),
        F.month(d).cast("bigint").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        dow.alias("day_of_week"),
        F.when(dow.isin(1, 7), F.lit("Weekend")).otherwise(F.lit("Weekday")).alias("day_type"),
    ]
