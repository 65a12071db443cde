"""Silver layer: validate, clean and type the raw patient and claim extracts.

Every raw field is text. A row whose checked fields cannot be typed is left out of
staging and reported by :func:`validate_raw_claims` so it can be quarantined; rows
without their ids are dropped silently, as the extracts have always carried them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsmith.functions import (
    amount_or_zero, decode_sex, flag_presence, integer_text, is_valid_amount, is_valid_date,
    is_valid_integer, parse_compact_date,
)
from claimsmith.operators.relational import latest_per_key, require_keys
from claimsmith.schemas import STAGED_BENEFICIARY

# Fields whose text must be typable, per source, with the kind of value expected.
BENEFICIARY_CHECKS = [("bene_birth_dt", "date"), ("bene_death_dt", "date")]
INPATIENT_CHECKS = [
    ("clm_from_dt", "date"), ("clm_thru_dt", "date"), ("clm_admsn_dt", "date"),
    ("nch_bene_dschrg_dt", "date"),
    ("clm_pmt_amt", "amount"), ("nch_prmry_pyr_clm_pd_amt", "amount"),
    ("nch_bene_ip_ddctbl_amt", "amount"), ("nch_bene_pta_coinsrnc_lblty_am", "amount"),
    ("nch_bene_blood_ddctbl_lblty_am", "amount"),
    ("clm_utlztn_day_cnt", "integer"), ("at_physn_npi", "integer"), ("op_physn_npi", "integer"),
]
CARRIER_CHECKS = [
    ("clm_from_dt", "date"), ("clm_thru_dt", "date"), ("prf_physn_npi_1", "integer"),
    ("line_nch_pmt_amt_1", "amount"), ("line_bene_ptb_ddctbl_amt_1", "amount"),
    ("line_coinsrnc_amt_1", "amount"), ("line_bene_prmry_pyr_pd_amt_1", "amount"),
    ("line_alowd_chrg_amt_1", "amount"),
]

# Checked fields and the claim-id column of each raw source.
SOURCE_CHECKS = {
    "beneficiary": (BENEFICIARY_CHECKS, None),
    "inpatient": (INPATIENT_CHECKS, "clm_id"),
    "carrier": (CARRIER_CHECKS, "clm_id"),
}

_VALIDATORS = {"date": is_valid_date, "amount": is_valid_amount, "integer": is_valid_integer}
REASONS = {"date": "bad_date", "amount": "bad_amount", "integer": "bad_integer"}


def row_is_clean(checks: list[tuple[str, str]]) -> Column:
    """True when every checked field of the row can be typed."""
    cond = F.lit(True)
    for field, kind in checks:
        cond = cond & _VALIDATORS[kind](F.col(field))
    return cond


def bad_fields(df: DataFrame, source: str, checks: list[tuple[str, str]],
               claim_col: str | None) -> DataFrame:
    """One row per untypable field per raw row (a generator, no shuffle)."""
    problems = F.array(*[
        F.when(~_VALIDATORS[kind](F.col(field)),
               F.struct(F.lit(field).alias("field"), F.col(field).alias("raw_value"),
                        F.lit(REASONS[kind]).alias("reason")))
        for field, kind in checks
    ])
    claim = F.col(claim_col) if claim_col else F.lit(None).cast("string")
    return (df.select(F.lit(source).alias("source"), F.col("desynpuf_id").alias("patient_id"),
                      claim.alias("claim_id"),
                      F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("p"))
            .select("source", "patient_id", "claim_id", "p.field", "p.raw_value", "p.reason"))


def validate_raw_claims(beneficiary: DataFrame, inpatient: DataFrame,
                        carrier: DataFrame) -> DataFrame:
    """Report every raw field that cannot be typed, for rows that carry their ids."""
    return (bad_fields(require_keys(beneficiary, "desynpuf_id"), "beneficiary",
                       BENEFICIARY_CHECKS, None)
            .unionByName(bad_fields(require_keys(inpatient, "desynpuf_id", "clm_id"),
                                    "inpatient", INPATIENT_CHECKS, "clm_id"))
            .unionByName(bad_fields(require_keys(carrier, "desynpuf_id", "clm_id"),
                                    "carrier", CARRIER_CHECKS, "clm_id")))


def keep_clean(df: DataFrame, checks: list[tuple[str, str]], source: str,
               on_bad: str = "drop") -> DataFrame:
    """Rows whose checked fields can all be typed.

    ``on_bad="drop"`` leaves the others out (they are quarantined separately);
    ``on_bad="fail"`` makes the job fail on the first untypable row instead, as a
    strict load gate.
    """
    clean = row_is_clean(checks)
    if on_bad == "drop":
        return df.where(clean)
    if on_bad == "fail":
        return df.where(F.when(clean, F.lit(True)).otherwise(
            F.raise_error(F.lit(f"untypable field in raw {source} rows"))))
    raise ValueError(f"on_bad must be 'drop' or 'fail', not {on_bad!r}")


def rejected_rows(raw: DataFrame, source: str) -> DataFrame:
    """The whole raw rows that staging leaves out because a field cannot be typed."""
    checks, keys = {
        "beneficiary": (BENEFICIARY_CHECKS, ["desynpuf_id"]),
        "inpatient": (INPATIENT_CHECKS, ["desynpuf_id", "clm_id"]),
        "carrier": (CARRIER_CHECKS, ["desynpuf_id", "clm_id"]),
    }[source]
    return require_keys(raw, *keys).where(~row_is_clean(checks))


def stage_beneficiary_year(raw: DataFrame, year: str | int | None = None,
                           keep: list[str] | None = None, on_bad: str = "drop") -> DataFrame:
    """Clean yearly patient snapshots; all file years unless one is given."""
    df = keep_clean(require_keys(raw, "desynpuf_id"), BENEFICIARY_CHECKS, "beneficiary", on_bad)
    if year is not None:
        df = df.where(F.col("file_year") == F.lit(str(year)))
    return df.select(
        F.col("desynpuf_id").alias("patient_id"),
        parse_compact_date("bene_birth_dt").alias("birth_date"),
        parse_compact_date("bene_death_dt").alias("death_date"),
        decode_sex("bene_sex_ident_cd").alias("gender"),
        flag_presence("bene_death_dt").alias("vital_status"),
        integer_text("sp_state_code").cast("string").alias("state_code"),
        F.col("file_year").cast("string").alias("snapshot_year"),
        *[F.col(c) for c in (keep or [])],
    )


def stage_beneficiaries(staged_years: DataFrame) -> DataFrame:
    """One current row per patient: from the latest snapshot year it appears in.

    Ties within that year are broken by the remaining columns, so reruns agree.
    """
    return latest_per_key(staged_years.select(*STAGED_BENEFICIARY), ["patient_id"],
                          ["snapshot_year"])


def stage_inpatient(raw: DataFrame, keep: list[str] | None = None,
                    on_bad: str = "drop") -> DataFrame:
    """Clean and type hospital claims, with patient cost and reported stay length."""
    df = keep_clean(require_keys(raw, "desynpuf_id", "clm_id"), INPATIENT_CHECKS, "inpatient",
                    on_bad)
    deductible = amount_or_zero("nch_bene_ip_ddctbl_amt")
    coinsurance = amount_or_zero("nch_bene_pta_coinsrnc_lblty_am")
    blood = amount_or_zero("nch_bene_blood_ddctbl_lblty_am")
    return df.select(
        F.col("desynpuf_id").alias("patient_id"),
        F.col("clm_id").alias("claim_id"),
        F.col("prvdr_num").alias("provider_institution_id"),
        F.col("segment"),
        parse_compact_date("clm_from_dt").alias("claims_start_date"),
        parse_compact_date("clm_thru_dt").alias("claims_end_date"),
        parse_compact_date("clm_admsn_dt").alias("admission_date"),
        parse_compact_date("nch_bene_dschrg_dt").alias("discharge_date"),
        F.col("clm_drg_cd").alias("drg_code"),
        F.col("icd9_dgns_cd_1").alias("primary_diagnosis_code"),
        F.col("icd9_prcdr_cd_1").alias("primary_procedure_code"),
        integer_text("at_physn_npi").alias("attending_physician_npi"),
        integer_text("op_physn_npi").alias("operating_physician_npi"),
        amount_or_zero("clm_pmt_amt").alias("program_payment_amt"),
        amount_or_zero("nch_prmry_pyr_clm_pd_amt").alias("primary_payer_paid_amt"),
        deductible.alias("inpatient_deductible_amt"),
        coinsurance.alias("patient_coinsurance_amt"),
        blood.alias("blood_deductible_amt"),
        (deductible + coinsurance + blood).alias("total_patient_cost"),
        integer_text("clm_utlztn_day_cnt").alias("length_of_stay_days"),
        *[F.col(c) for c in (keep or [])],
    )


def stage_carrier(raw: DataFrame, keep: list[str] | None = None,
                  on_bad: str = "drop") -> DataFrame:
    """Clean and type physician claims from both files, reading line item 1 only."""
    df = keep_clean(require_keys(raw, "desynpuf_id", "clm_id"), CARRIER_CHECKS, "carrier", on_bad)
    deductible = amount_or_zero("line_bene_ptb_ddctbl_amt_1")
    coinsurance = amount_or_zero("line_coinsrnc_amt_1")
    return df.select(
        F.col("desynpuf_id").alias("patient_id"),
        F.col("clm_id").alias("claim_id"),
        F.lit("1").alias("segment"),
        parse_compact_date("clm_from_dt").alias("claims_start_date"),
        parse_compact_date("clm_thru_dt").alias("claims_end_date"),
        F.col("icd9_dgns_cd_1").alias("primary_diagnosis_code"),
        F.col("hcpcs_cd_1").alias("primary_procedure_code"),
        integer_text("prf_physn_npi_1").alias("provider_physician_npi"),
        amount_or_zero("line_nch_pmt_amt_1").alias("program_payment_amt"),
        deductible.alias("patient_deductible_amt"),
        coinsurance.alias("patient_coinsurance_amt"),
        amount_or_zero("line_bene_prmry_pyr_pd_amt_1").alias("primary_payer_paid_amt"),
        amount_or_zero("line_alowd_chrg_amt_1").alias("allowed_charge_amt"),
        (deductible + coinsurance).alias("total_patient_cost"),
        F.col("file_part").alias("snapshot_batch"),
        *[F.col(c) for c in (keep or [])],
    )


def stage_carrier_part(raw: DataFrame, batch: str = "A") -> DataFrame:
    """One carrier extract file (A or B) on its own, by the same rules."""
    return stage_carrier(raw.where(F.col("file_part") == F.lit(batch)))

