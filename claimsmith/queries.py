"""Named jobs over a folder of raw tables: each takes (spark, folder) and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Jobs that store tables
write them under a fresh folder inside the cluster's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.plans import analytics, audits, staging, warehouse
from claimsmith.plans.models import ClaimsModels, load_diagnosis_lookup
from claimsmith.session import new_run_dir
from claimsmith.sources.sinks import read_date_range
from claimsmith.sources.tables import RawTables


def _models(spark: SparkSession, root: str, carry: list[str] | None = None) -> ClaimsModels:
    return ClaimsModels.from_dir(spark, root, carry)


def _warehouse(spark: SparkSession, name: str) -> warehouse.Warehouse:
    return warehouse.Warehouse(new_run_dir(spark, name))


# Staging -------------------------------------------------------------------------------

def stage_beneficiary_year(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned patient snapshots of every file year; bad rows are quarantined first."""
    m = _models(spark, root)
    return warehouse.stage_with_quarantine(m.beneficiary_raw, "beneficiary",
                                           m.beneficiary_years, _warehouse(spark, "stage"))


def stage_beneficiaries(spark: SparkSession, root: str) -> DataFrame:
    """One current snapshot row per patient."""
    return _models(spark, root).patients


def stage_inpatient(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned and typed hospital claims; bad rows are quarantined first."""
    m = _models(spark, root)
    return warehouse.stage_with_quarantine(m.inpatient_raw, "inpatient", m.inpatient,
                                           _warehouse(spark, "stage"))


def stage_carrier(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned physician claims of both files, line item 1; bad rows are quarantined first."""
    m = _models(spark, root)
    return warehouse.stage_with_quarantine(m.carrier_raw, "carrier", m.carrier,
                                           _warehouse(spark, "stage"))


def stage_carrier_part(spark: SparkSession, root: str, batch: str = "A") -> DataFrame:
    """Cleaned physician claims of one extract file."""
    return staging.stage_carrier_part(RawTables(spark, root).carrier_claims, batch)


def load_diagnosis_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    """The diagnosis lookup as given."""
    return load_diagnosis_lookup(RawTables(spark, root).icd9_codes)


def validate_raw_claims(spark: SparkSession, root: str) -> DataFrame:
    """Untypable raw fields; stored in the quarantine table, returned as stored."""
    m = _models(spark, root)
    wh = _warehouse(spark, "quarantine")
    warehouse.quarantine_bad_rows(m, wh)
    return spark.read.parquet(wh.path("quarantine", "bad_fields"))


def profile_raw_columns(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULLs and distinct values of every raw claim and patient column."""
    t = RawTables(spark, root)
    return audits.profile_raw_columns({"beneficiary_summary": t.beneficiary_summary,
                                       "inpatient_claims": t.inpatient_claims,
                                       "carrier_claims": t.carrier_claims})


def carrier_line_items(spark: SparkSession, root: str) -> DataFrame:
    """Every present carrier line item as a row."""
    return audits.carrier_line_items(RawTables(spark, root).carrier_claims)


# Gold tables ------------------------------------------------------------------------------

def build_claims_fact(spark: SparkSession, root: str) -> DataFrame:
    """Build, store (month-partitioned) and check the claims fact; the stored rows."""
    return warehouse.build_claims_fact(_models(spark, root), _warehouse(spark, "fact"))


def build_provider_dim(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the provider dimension."""
    return warehouse.build_provider_dim(_models(spark, root), _warehouse(spark, "providers"))


def claims_in_date_range(spark: SparkSession, root: str, start_date: str = "2009-01-01",
                         end_date: str = "2009-03-31") -> DataFrame:
    """Stored fact rows in a date range, reading only the overlapping month folders."""
    m = _models(spark, root)
    wh = _warehouse(spark, "fact-range")
    warehouse.write_fact(m, wh)
    return read_date_range(spark, wh.gold(warehouse.FACT_TABLE), start_date, end_date)


def check_fact_quality(spark: SparkSession, root: str) -> DataFrame:
    """The fact's three checks, run on the written fact, with failing rows stored."""
    return warehouse.check_fact_quality_on_store(_models(spark, root), _warehouse(spark, "checks"))


def publish_dashboard_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Write the dashboard extracts from the stored fact; one row per extract."""
    m = _models(spark, root)
    wh = _warehouse(spark, "extracts")
    warehouse.write_fact(m, wh)
    return warehouse.publish_dashboard_extracts(spark, wh)


def publish_silver_views(spark: SparkSession, root: str) -> DataFrame:
    """Expose the staged models as views; one row per view with its row count."""
    wh = _warehouse(spark, "silver")
    warehouse.store_silver(_models(spark, root), wh)
    return warehouse.publish_silver_views(spark, wh)


# Dashboard and analysis queries over the fact --------------------------------------------

def spend_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Where the money goes: programme payment and claim count per patient state."""
    return analytics.spend_by_state(_models(spark, root).fact)


def avg_payment_by_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    """Average programme payment per diagnosis code and its description."""
    return analytics.avg_payment_by_diagnosis(_models(spark, root).fact)


def patient_cost_trend(spark: SparkSession, root: str, grain: str = "month") -> DataFrame:
    """Patient out-of-pocket cost per month (or quarter, year) of claim start."""
    return analytics.patient_cost_trend(_models(spark, root).fact, grain)


def cost_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Claim count and patient cost per age at claim, with the largest cost."""
    return analytics.cost_by_age(_models(spark, root).fact)


def top_diagnoses(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k diagnosis groups with the highest average payment."""
    return analytics.top_diagnoses(_models(spark, root).fact, k)


def patient_annual_spend(spark: SparkSession, root: str) -> DataFrame:
    """Claims, payment, own cost and gross amount per patient and year."""
    return analytics.patient_annual_spend(_models(spark, root).fact)


def top_patients_by_spend(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k patients with the largest gross claim amount."""
    m = _models(spark, root)
    return analytics.top_patients_by_spend(m.fact, k)


def running_patient_cost(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's cumulative out-of-pocket cost by claim start day."""
    return analytics.running_patient_cost(_models(spark, root).fact)


def state_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly payment per state with the change from the month before."""
    return analytics.state_month_over_month(_models(spark, root).fact)


def spend_rollup_state_year_category(spark: SparkSession, root: str) -> DataFrame:
    """Payment totals by state, year and category, with subtotals."""
    return analytics.spend_rollup_state_year_category(_models(spark, root).fact)


def cost_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Patient cost and payment per five-year age band."""
    return analytics.cost_by_age_band(_models(spark, root).fact)


def monthly_spend_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Monthly payment and gross amount for inpatient and carrier claims."""
    return analytics.monthly_spend_by_category(_models(spark, root).fact)


def spend_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Claims, distinct patients, payment and patient cost per gender."""
    return analytics.spend_by_gender(_models(spark, root).fact)


def claims_per_patient_histogram(spark: SparkSession, root: str) -> DataFrame:
    """How many patients have each number of fact rows."""
    return analytics.claims_per_patient_histogram(_models(spark, root).fact)


def approx_patients_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct patients per state, from mergeable sketches."""
    return analytics.approx_patients_by_state(_models(spark, root).fact)


def approx_monthly_active_patients(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct patients with a claim starting each month."""
    return analytics.approx_monthly_active_patients(_models(spark, root).fact)


def approx_payment_quantiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Approximate payment quantiles per category and year."""
    return analytics.approx_payment_quantiles_by_category(_models(spark, root).fact)


def approx_cost_quantiles_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Approximate patient-cost quantiles per age band."""
    return analytics.approx_cost_quantiles_by_age_band(_models(spark, root).fact)


def frequent_diagnosis_codes(spark: SparkSession, root: str) -> DataFrame:
    """Diagnosis codes carrying at least one percent of fact rows."""
    return analytics.frequent_diagnosis_codes(_models(spark, root).fact)


# Staged-claims analyses -------------------------------------------------------------------

def inpatient_cost_by_drg(spark: SparkSession, root: str) -> DataFrame:
    """Hospital payment and stay length per diagnosis-related group."""
    return analytics.inpatient_cost_by_drg(_models(spark, root).inpatient)


def length_of_stay_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Hospital claim rows and payment per reported stay length."""
    return analytics.length_of_stay_distribution(_models(spark, root).inpatient)


def third_party_payments(spark: SparkSession, root: str) -> DataFrame:
    """Other payers' payments per claim category, which gross leaves out."""
    m = _models(spark, root)
    return analytics.third_party_payments(m.inpatient, m.carrier)


def carrier_procedure_charges(spark: SparkSession, root: str) -> DataFrame:
    """Allowed charge against payment per procedure, over all line items."""
    return analytics.carrier_procedure_charges(carrier_line_items(spark, root))


def carrier_line_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Carrier payment per line number, including lines the fact ignores."""
    return analytics.carrier_line_coverage(carrier_line_items(spark, root))


def provider_claim_activity(spark: SparkSession, root: str) -> DataFrame:
    """Claim rows, patients and payment per physician NPI and role."""
    m = _models(spark, root)
    return analytics.provider_claim_activity(m.inpatient, m.carrier)


# Checks and investigations ----------------------------------------------------------------

def check_unique_claim_key(spark: SparkSession, root: str) -> DataFrame:
    """Fact keys that occur more than once."""
    return audits.check_unique_claim_key(_models(spark, root).fact)


def check_claim_key_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose key is NULL."""
    return audits.check_claim_key_not_null(_models(spark, root).fact)


def check_payment_range(spark: SparkSession, root: str, min_value: float = -10000.0) -> DataFrame:
    """Fact rows paid below the accepted minimum, or NaN."""
    return audits.check_payment_range(_models(spark, root).fact, min_value)


def carrier_claims_in_both_files(spark: SparkSession, root: str) -> DataFrame:
    """Carrier claims delivered in both extract files."""
    return audits.carrier_claims_in_both_files(_models(spark, root).carrier)


def claims_after_death(spark: SparkSession, root: str) -> DataFrame:
    """Fact claims starting after the patient's recorded death date."""
    m = _models(spark, root)
    return audits.claims_after_death(m.fact, m.patients, m.hot_patients)


def claims_without_patient(spark: SparkSession, root: str) -> DataFrame:
    """Fact claims per category whose patient has no usable snapshot."""
    m = _models(spark, root)
    return audits.claims_without_patient(m.fact, m.patients, m.hot_patients)


def unmatched_diagnosis_codes(spark: SparkSession, root: str) -> DataFrame:
    """Fact diagnosis codes the lookup gives no description."""
    return audits.unmatched_diagnosis_codes(_models(spark, root).fact)


def lookup_code_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Lookup codes listed more than once, which multiply fact rows."""
    return audits.lookup_code_repeats(_models(spark, root).lookup)


def reconcile_fact_with_staging(spark: SparkSession, root: str) -> DataFrame:
    """Fact against staged rows and payment per category in the window."""
    m = _models(spark, root)
    return audits.reconcile_fact_with_staging(m.inpatient, m.carrier, m.fact)


def fact_dates_missing_from_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Fact start dates with no row in the date dimension."""
    m = _models(spark, root)
    return audits.fact_dates_missing_from_calendar(m.fact, m.date_dim())


def claim_dates_out_of_order(spark: SparkSession, root: str) -> DataFrame:
    """Staged claims whose dates contradict each other."""
    m = _models(spark, root)
    return audits.claim_dates_out_of_order(m.inpatient, m.carrier)


def late_landed_claims(spark: SparkSession, root: str, days: int = 365) -> DataFrame:
    """Claims landing long after service, per category and landing month."""
    m = _models(spark, root, carry=["landed_at"])
    return audits.late_landed_claims(m.inpatient, m.carrier, days)


def claims_with_snapshot_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Each fact claim with the state and gender of its own year."""
    m = _models(spark, root)
    return audits.claims_with_snapshot_demographics(m.fact, m.beneficiary_years,
                                                    m.hot_patients)


def beneficiary_state_changes(spark: SparkSession, root: str) -> DataFrame:
    """Patients whose state changes between consecutive snapshot years."""
    return audits.beneficiary_state_changes(_models(spark, root).beneficiary_years)


# Landing ----------------------------------------------------------------------------------


# Incremental loads --------------------------------------------------------------------------


# Streaming --------------------------------------------------------------------------------

def _claim_streams(spark: SparkSession, root: str):
    from claimsmith.streaming.claims import ClaimStreams, table_stream
    t = RawTables(spark, root)
    m = _models(spark, root)
    inp = table_stream(spark, f"{root}/inpatient_claims.parquet", t.inpatient_claims.schema)
    car = table_stream(spark, f"{root}/carrier_claims.parquet", t.carrier_claims.schema)
    # Stored once: every micro-batch joins the current patients.
    patients = new_run_dir(spark, "stream-patients")
    m.patients.write.parquet(patients)
    return ClaimStreams(inp, car, spark.read.parquet(patients), m.lookup, m.hot_patients)


def stream_claims_fact(spark: SparkSession, root: str) -> DataFrame:
    """Claims appended to the fact as they arrive; the fact once all have arrived."""
    from claimsmith.schemas import FACT_COLUMNS
    from claimsmith.streaming import claims
    wh = _warehouse(spark, "stream-fact")
    fact_path = wh.gold(warehouse.FACT_TABLE)
    claims.stream_claims_fact(_claim_streams(spark, root), fact_path,
                              wh.path("quarantine", "bad_fields"), wh.path("checkpoints", "fact"))
    from claimsmith.schemas import STORED_FACT_SCHEMA
    from claimsmith.sources.sinks import read_stored
    return read_stored(spark, fact_path, STORED_FACT_SCHEMA).select(*FACT_COLUMNS)


def stream_spend_by_state(spark: SparkSession, root: str) -> DataFrame:
    """State totals kept current from arriving claims; the totals once all have arrived."""
    from claimsmith.streaming import claims
    wh = _warehouse(spark, "stream-state")
    path = wh.path("extracts", "spend_by_state")
    claims.stream_spend_by_state(_claim_streams(spark, root), path,
                                 wh.path("checkpoints", "state"))
    return spark.read.parquet(path)


def stream_patient_cost_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly patient cost kept current from arriving claims."""
    from claimsmith.streaming import claims
    wh = _warehouse(spark, "stream-trend")
    path = wh.path("extracts", "patient_cost_trend")
    claims.stream_patient_cost_trend(_claim_streams(spark, root), path,
                                     wh.path("checkpoints", "trend"))
    return claims.read_cost_trend(spark, path)


# Whole refresh ----------------------------------------------------------------------------

def refresh_claims_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Land, register, stage, build the three gold tables and check the fact."""
    return warehouse.refresh(RawTables(spark, root), _warehouse(spark, "refresh"))


def repeated_raw_claim_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated raw claim rows per source, before staging."""
    t = RawTables(spark, root)
    return audits.repeated_raw_claim_rows({"inpatient": t.inpatient_claims,
                                           "carrier": t.carrier_claims})


def fact_month_partition_profile(spark: SparkSession, root: str) -> DataFrame:
    """Write the month-partitioned fact, then profile each stored month."""
    m = _models(spark, root)
    wh = _warehouse(spark, "month-profile")
    warehouse.write_fact(m, wh)
    from claimsmith.schemas import STORED_FACT_SCHEMA
    from claimsmith.sources.sinks import read_stored
    return audits.fact_month_partition_profile(
        read_stored(spark, wh.gold(warehouse.FACT_TABLE), STORED_FACT_SCHEMA))


# Deliveries all the way ---------------------------------------------------------------------


def publish_gold_tables(spark: SparkSession, root: str) -> DataFrame:
    """Publish the fact and both dimensions by name; one row per column."""
    return warehouse.publish_gold_tables(_models(spark, root), _warehouse(spark, "gold"))


def strict_staging_failures(spark: SparkSession, root: str) -> DataFrame:
    """Stage strictly: the fields for which raw tables are refused."""
    return warehouse.stage_strictly(_models(spark, root), _warehouse(spark, "strict"))


def provider_dim_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Physicians on window claims missing from the dimension, and unused entries."""
    m = _models(spark, root)
    return audits.provider_dim_orphans(
        staging.stage_inpatient(m.inpatient_raw, keep=["ot_physn_npi"]),
        staging.stage_carrier(m.carrier_raw, keep=["prf_physn_npi_2", "prf_physn_npi_3"]),
        m.provider_dim)


def hospital_readmissions(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Share of hospital stays followed by another admission within 30 days."""
    return analytics.hospital_readmissions(_models(spark, root).inpatient, days)


def provider_charge_index(spark: SparkSession, root: str) -> DataFrame:
    """Physicians' allowed charges against the mean for the same procedures."""
    return analytics.provider_charge_index(carrier_line_items(spark, root))


def predict_patient_cost(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's gross claim amount of 2010, predicted from 2008 and 2009."""
    m = _models(spark, root)
    return analytics.predict_patient_cost(m.inpatient, m.carrier)


# Upkeep of the stored fact --------------------------------------------------------------------


def _snapshots_through(spark: SparkSession, root: str, last_year: str) -> DataFrame:
    return RawTables(spark, root).beneficiary_summary.where(F.col("file_year") <= last_year)


# Lookup releases, typed tables and versions ------------------------------------------------------

def read_lookup_releases(spark: SparkSession, root: str) -> DataFrame:
    """Every record of the delivered lookup files, quoted fields with line breaks included."""
    from claimsmith.sources.separated import read_separated
    return read_separated(RawTables(spark, root).lookup_releases, ["icd9_code", "description", "coding_note"])


def publish_fact_versions(spark: SparkSession, root: str,
                          load_times: tuple[str, ...] = ("2009-01-01", "2010-01-01", "2011-01-01")) -> DataFrame:
    """Publish the fact as of several load times under one name; one row per version."""
    from claimsmith.plans import versions
    times = [dt.datetime.fromisoformat(t).replace(tzinfo=dt.timezone.utc) for t in load_times]
    wh = _warehouse(spark, "versions")
    return versions.publish_fact_versions(_models(spark, root, ["landed_at"]).fact, times,
                                          wh.path("silver", "arrived"), wh.gold(warehouse.FACT_TABLE))


# Broader codes and payment shifts ----------------------------------------------------------------

def label_claims_by_parent_code(spark: SparkSession, root: str) -> DataFrame:
    """Claims of the fact's window with the nearest listed diagnosis code and its description."""
    from claimsmith.operators.relational import filter_date_window
    from claimsmith.plans import marts
    m = _models(spark, root)
    claims = filter_date_window(marts.conformed_claims(m.inpatient, m.carrier), "claims_start_date", *marts.FACT_WINDOW)
    return analytics.label_claims_by_parent_code(claims, m.lookup)


def flag_payment_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Months whose payments fall outside the bounds that earlier months set."""
    from claimsmith.plans import shifts
    store = _warehouse(spark, "shifts").path("gold", "payment_sketches")
    return shifts.flag_payment_shifts(_models(spark, root).fact, store, dt.date(2010, 1, 1))
