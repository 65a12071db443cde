"""Column -> Column expressions used by the staging and mart models."""

from claimsmith.functions.columns import (
    SURROGATE_NULL,
    age_at_claim,
    amount,
    amount_or_zero,
    calendar_attributes,
    decode_sex,
    flag_presence,
    gross_claim_amount,
    integer_text,
    is_valid_amount,
    is_valid_date,
    is_valid_integer,
    month_start,
    parse_compact_date,
    period_start,
    surrogate_key,
    utc_date,
)

__all__ = [
    "SURROGATE_NULL", "age_at_claim", "amount", "amount_or_zero", "calendar_attributes",
    "decode_sex", "flag_presence", "gross_claim_amount", "integer_text", "is_valid_amount",
    "is_valid_date", "is_valid_integer", "month_start", "parse_compact_date", "period_start",
    "surrogate_key", "utc_date",
]
