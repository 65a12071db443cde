"""Gold layer: the claims fact, the provider dimension and the date dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.functions import (
    age_at_claim, calendar_attributes, gross_claim_amount, surrogate_key,
)
from claimsmith.operators.joins import join_lookup, join_unique
from claimsmith.operators.relational import (
    conform, date_spine, distinct_values, filter_date_window, union_parts,
)
from claimsmith.schemas import CONFORMED_CLAIM, FACT_COLUMNS

# Service-date window of the fact, both ends inclusive.
FACT_WINDOW = ("2008-01-01", "2010-12-31")
# Calendar of the date dimension: start included, end excluded.
CALENDAR = ("2008-01-01", "2010-12-31")


def conformed_claims(inpatient: DataFrame, carrier: DataFrame,
                     carry: list[str] | None = None) -> DataFrame:
    """Inpatient and carrier claims on the ten shared columns, stacked.

    Carrier claims report no stay, so their stay length is 0 (not NULL).
    """
    cols = CONFORMED_CLAIM + list(carry or [])
    inp = conform(inpatient, cols, {"claim_category": "Inpatient"})
    car = conform(carrier, cols, {"claim_category": "Carrier",
                                  "length_of_stay_days": F.lit(0).cast("bigint")})
    return union_parts([inp, car])


def build_claims_fact(inpatient: DataFrame, carrier: DataFrame, patients: DataFrame,
                      lookup: DataFrame, window: tuple[str, str] = FACT_WINDOW,
                      carry: list[str] | None = None,
                      hot_patients: DataFrame | None = None,
                      patient_rows_at_most: int | None = None) -> DataFrame:
    """Every claim in the window with key, demographics, diagnosis text, age and gross.

    ``inpatient`` and ``carrier`` are staged claims, ``patients`` the current row per
    patient and ``lookup`` the diagnosis codes. The window filter is pushed by
    Catalyst below the union into both claim scans; the lookup is broadcast after a
    size check; patients are broadcast when counted small, else joined by key with
    the claims of ``hot_patients`` (see :func:`~claimsmith.operators.joins.hot_keys`)
    salted over several tasks.
    """
    claims = filter_date_window(conformed_claims(inpatient, carrier, carry),
                                "claims_start_date", *window)
    demo = patients.select("patient_id", "birth_date", "gender", "state_code")
    joined = join_unique(claims, demo, "patient_id", hot=hot_patients,
                         right_rows_at_most=patient_rows_at_most)
    codes = lookup.select(F.col("icd9_code"),
                          F.col("description").alias("primary_diagnosis_description"))
    joined = join_lookup(joined, codes, "primary_diagnosis_code", "icd9_code")
    out = joined.select(
        surrogate_key("claim_id", "claim_category", "segment").alias("medical_claim_pk"),
        *CONFORMED_CLAIM,
        age_at_claim("claims_start_date", "birth_date").alias("patient_age_at_claim"),
        gross_claim_amount("program_payment_amt", "total_patient_cost")
        .alias("total_gross_claim_amt"),
        "primary_diagnosis_description", "birth_date", "gender", "state_code",
        *list(carry or []),
    )
    return out.select(*FACT_COLUMNS, *list(carry or []))


def build_provider_dim(inpatient: DataFrame, carrier: DataFrame) -> DataFrame:
    """Every distinct physician NPI on staged claims (no date window), with a hash key.

    NPIs are integers, so a zero-padded raw NPI and its short form are one provider.
    """
    npis = distinct_values([(inpatient, "attending_physician_npi"),
                            (inpatient, "operating_physician_npi"),
                            (carrier, "provider_physician_npi")], "provider_npi")
    return npis.select(surrogate_key("provider_npi").alias("provider_key"),
                       F.col("provider_npi").cast("bigint"))


def build_date_dim(spark: SparkSession, start: str = CALENDAR[0],
                   end: str = CALENDAR[1]) -> DataFrame:
    """Calendar dimension, one row per day from start up to, not including, end."""
    days = date_spine(spark, start, end, "date_actual")
    return days.select("date_actual", *calendar_attributes("date_actual"))
