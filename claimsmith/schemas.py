"""Column lists of the raw extracts and of every staged and gold model."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw beneficiary (patient snapshot) columns, as the extract names them.
BENEFICIARY_RAW = [
    "desynpuf_id", "bene_birth_dt", "bene_death_dt", "bene_sex_ident_cd", "bene_race_cd",
    "bene_esrd_ind", "sp_state_code", "bene_county_cd", "bene_hi_cvrage_tot_mons",
    "bene_smi_cvrage_tot_mons", "sp_chf", "sp_diabetes", "medreimb_ip", "benres_ip",
    "medreimb_car", "benres_car",
]

# Raw hospital (inpatient) claim columns.
INPATIENT_RAW = [
    "desynpuf_id", "clm_id", "segment", "clm_from_dt", "clm_thru_dt", "prvdr_num",
    "clm_pmt_amt", "nch_prmry_pyr_clm_pd_amt", "at_physn_npi", "op_physn_npi", "ot_physn_npi",
    "clm_admsn_dt", "admtng_icd9_dgns_cd", "clm_pass_thru_per_diem_amt",
    "nch_bene_ip_ddctbl_amt", "nch_bene_pta_coinsrnc_lblty_am",
    "nch_bene_blood_ddctbl_lblty_am", "clm_utlztn_day_cnt", "nch_bene_dschrg_dt", "clm_drg_cd",
    "icd9_dgns_cd_1", "icd9_dgns_cd_2", "icd9_dgns_cd_3", "icd9_dgns_cd_4", "icd9_dgns_cd_5",
    "icd9_prcdr_cd_1", "icd9_prcdr_cd_2", "icd9_prcdr_cd_3",
]

# The ten fields of one carrier line item; line n carries them with suffix _n.
CARRIER_LINE_FIELDS = [
    "prf_physn_npi", "tax_num", "hcpcs_cd", "line_nch_pmt_amt", "line_bene_ptb_ddctbl_amt",
    "line_bene_prmry_pyr_pd_amt", "line_coinsrnc_amt", "line_alowd_chrg_amt",
    "line_prcsg_ind_cd", "line_icd9_dgns_cd",
]
CARRIER_LINES = (1, 2, 3)

# Raw physician (carrier) claim columns.
CARRIER_RAW = (
    ["desynpuf_id", "clm_id", "clm_from_dt", "clm_thru_dt",
     "icd9_dgns_cd_1", "icd9_dgns_cd_2", "icd9_dgns_cd_3", "icd9_dgns_cd_4"]
    + [f"{f}_{n}" for n in CARRIER_LINES for f in CARRIER_LINE_FIELDS]
)

# Raw columns per dataset, used when binding a CSV extract by its header.
RAW_COLUMNS = {
    "beneficiary": BENEFICIARY_RAW,
    "inpatient": INPATIENT_RAW,
    "carrier": CARRIER_RAW,
}

STAGED_BENEFICIARY = [
    "patient_id", "birth_date", "death_date", "gender", "vital_status", "state_code",
    "snapshot_year",
]

STAGED_INPATIENT = [
    "patient_id", "claim_id", "provider_institution_id", "segment", "claims_start_date",
    "claims_end_date", "admission_date", "discharge_date", "drg_code", "primary_diagnosis_code",
    "primary_procedure_code", "attending_physician_npi", "operating_physician_npi",
    "program_payment_amt", "primary_payer_paid_amt", "inpatient_deductible_amt",
    "patient_coinsurance_amt", "blood_deductible_amt", "total_patient_cost", "length_of_stay_days",
]

STAGED_CARRIER = [
    "patient_id", "claim_id", "segment", "claims_start_date", "claims_end_date",
    "primary_diagnosis_code", "primary_procedure_code", "provider_physician_npi",
    "program_payment_amt", "patient_deductible_amt", "patient_coinsurance_amt",
    "primary_payer_paid_amt", "allowed_charge_amt", "total_patient_cost", "snapshot_batch",
]

# Columns inpatient and carrier claims share in the fact, in fact order.
CONFORMED_CLAIM = [
    "patient_id", "claim_id", "segment", "claims_start_date", "claims_end_date",
    "program_payment_amt", "total_patient_cost", "primary_diagnosis_code", "claim_category",
    "length_of_stay_days",
]

FACT_COLUMNS = [
    "medical_claim_pk", "patient_id", "claim_id", "segment", "claims_start_date",
    "claims_end_date", "program_payment_amt", "total_patient_cost", "primary_diagnosis_code",
    "claim_category", "length_of_stay_days", "patient_age_at_claim", "total_gross_claim_amt",
    "primary_diagnosis_description", "birth_date", "gender", "state_code",
]

# Storage-only column of the month-partitioned fact.
FACT_MONTH_COLUMN = "claim_month"

_FACT_TYPES = {
    "claims_start_date": T.DateType(), "claims_end_date": T.DateType(),
    "birth_date": T.DateType(), "program_payment_amt": T.DoubleType(),
    "total_patient_cost": T.DoubleType(), "total_gross_claim_amt": T.DoubleType(),
    "length_of_stay_days": T.LongType(), "patient_age_at_claim": T.LongType(),
}
# The fact's columns and types; the stored form adds the month column.
FACT_SCHEMA = T.StructType([T.StructField(c, _FACT_TYPES.get(c, T.StringType()))
                            for c in FACT_COLUMNS])
STORED_FACT_SCHEMA = T.StructType(FACT_SCHEMA.fields
                                  + [T.StructField(FACT_MONTH_COLUMN, T.DateType())])


def all_string_schema(columns: list[str]) -> T.StructType:
    """Schema of a raw extract: every field is nullable text."""
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])
