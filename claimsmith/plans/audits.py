"""Checks and investigations of the fact, the staged claims and the raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.functions import (
    amount_or_zero, integer_text, is_valid_amount, is_valid_integer, month_start, utc_date,
)
from claimsmith.operators.joins import join_unique
from claimsmith.operators.quality import (
    check_accepted_range, check_not_null, check_unique, outside_range,
)
from claimsmith.operators.relational import (
    filter_date_window, latest_per_key, require_keys, union_parts,
)
from claimsmith.plans.marts import FACT_WINDOW
from claimsmith.plans.staging import REASONS, SOURCE_CHECKS, row_is_clean
from claimsmith.schemas import CARRIER_LINE_FIELDS, CARRIER_LINES, STAGED_CARRIER

# Lowest programme payment the fact accepts (inclusive).
PAYMENT_MIN = -10000.0

CHECK_NAMES = ("unique_medical_claim_pk", "not_null_medical_claim_pk",
               "accepted_range_program_payment_amt")


def check_unique_claim_key(fact: DataFrame) -> DataFrame:
    """Fact keys that occur more than once (NULL keys ignored)."""
    return check_unique(fact, "medical_claim_pk", "n_rows")


def check_claim_key_not_null(fact: DataFrame) -> DataFrame:
    """Fact rows whose key is NULL."""
    return check_not_null(fact, "medical_claim_pk")


def check_payment_range(fact: DataFrame, min_value: float = PAYMENT_MIN) -> DataFrame:
    """Fact rows paid below the accepted minimum, or NaN."""
    return check_accepted_range(fact, "program_payment_amt", min_value=min_value).select(
        "medical_claim_pk", "claim_id", "claim_category", "segment", "program_payment_amt")


def fact_checks(fact: DataFrame) -> dict[str, DataFrame]:
    """The three checks of the fact by name, each returning its failing rows."""
    return {
        "unique_medical_claim_pk": check_unique_claim_key(fact),
        "not_null_medical_claim_pk": check_claim_key_not_null(fact),
        "accepted_range_program_payment_amt": check_payment_range(fact),
    }


def row_check_failures(fact: DataFrame, min_value: float = PAYMENT_MIN) -> DataFrame:
    """Fact rows failing the row-level checks (NULL key, payment out of range).

    Both checks are filters, so one scan finds them; a row failing both appears
    once per failed check, tagged with ``check_name``.
    """
    failed = F.array(
        F.when(F.col("medical_claim_pk").isNull(), F.lit("not_null_medical_claim_pk")),
        F.when(outside_range("program_payment_amt", min_value),
               F.lit("accepted_range_program_payment_amt")))
    return fact.select("*", F.explode(F.filter(failed, lambda c: c.isNotNull()))
                       .alias("check_name"))


def check_fact_quality(fact: DataFrame) -> DataFrame:
    """One row per check: its number of failing rows and whether it passed.

    The three failure counts are computed in one job as a union of three global
    aggregates, so no check result passes through the driver.
    """
    counts = None
    for name, failing in fact_checks(fact).items():
        part = failing.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(name).alias("check_name"), "failures")
        counts = part if counts is None else counts.unionByName(part)
    return counts.select("check_name", F.col("failures").cast("bigint"),
                         (F.col("failures") == 0).alias("passed"))


def carrier_claims_in_both_files(carrier: DataFrame) -> DataFrame:
    """Carrier claims delivered in both extract files, with whether all copies agree."""
    content = [c for c in STAGED_CARRIER if c not in ("claim_id", "snapshot_batch")]
    g = carrier.groupBy("claim_id").agg(
        F.count(F.when(F.col("snapshot_batch") == "A", 1)).alias("rows_a"),
        F.count(F.when(F.col("snapshot_batch") == "B", 1)).alias("rows_b"),
        F.countDistinct(F.struct(*content)).alias("_versions"))
    return g.where((F.col("rows_a") > 0) & (F.col("rows_b") > 0)).select(
        "claim_id", "rows_a", "rows_b", (F.col("_versions") == 1).alias("same_content"))


def claims_after_death(fact: DataFrame, patients: DataFrame,
                       hot: DataFrame | None = None) -> DataFrame:
    """Fact claims starting after the patient's recorded death date."""
    dead = patients.where(F.col("death_date").isNotNull()).select("patient_id", "death_date")
    j = join_unique(fact.select("medical_claim_pk", "patient_id", "claims_start_date"), dead,
                    "patient_id", "inner", hot=hot)
    return j.where(F.col("claims_start_date") > F.col("death_date")).select(
        "medical_claim_pk", "patient_id", "claims_start_date", "death_date",
        F.datediff("claims_start_date", "death_date").cast("bigint").alias("days_after_death"))


def claims_without_patient(fact: DataFrame, patients: DataFrame,
                           hot: DataFrame | None = None) -> DataFrame:
    """Per category, fact claims whose patient has no usable snapshot."""
    orphans = join_unique(fact, patients.select("patient_id"), "patient_id", "left_anti",
                          hot=hot)
    return orphans.groupBy("claim_category").agg(
        F.count(F.lit(1)).alias("orphan_rows"),
        F.countDistinct("patient_id").alias("orphan_patients"),
        F.sum("program_payment_amt").alias("orphan_payment"))


def unmatched_diagnosis_codes(fact: DataFrame) -> DataFrame:
    """Fact diagnosis codes that get no description from the lookup."""
    return (fact.where(F.col("primary_diagnosis_description").isNull())
            .groupBy("primary_diagnosis_code")
            .agg(F.count(F.lit(1)).alias("claim_rows"),
                 F.sum("program_payment_amt").alias("total_payment")))


def lookup_code_repeats(lookup: DataFrame) -> DataFrame:
    """Lookup codes listed more than once, which multiply fact rows."""
    return (lookup.groupBy("icd9_code")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("description").alias("n_descriptions"))
            .where(F.col("n_rows") > 1))


def reconcile_fact_with_staging(inpatient: DataFrame, carrier: DataFrame,
                                fact: DataFrame) -> DataFrame:
    """Staged and fact rows and payments per category inside the date window."""
    staged = (filter_date_window(inpatient, "claims_start_date", *FACT_WINDOW)
              .select(F.lit("Inpatient").alias("claim_category"), "program_payment_amt")
              .unionByName(filter_date_window(carrier, "claims_start_date", *FACT_WINDOW)
                           .select(F.lit("Carrier").alias("claim_category"),
                                   "program_payment_amt")))
    s = staged.groupBy("claim_category").agg(F.count(F.lit(1)).alias("staged_rows"),
                                             F.sum("program_payment_amt").alias("staged_payment"))
    f = fact.groupBy("claim_category").agg(F.count(F.lit(1)).alias("fact_rows"),
                                           F.sum("program_payment_amt").alias("fact_payment"))
    j = s.join(f, "claim_category", "left")
    rows = F.coalesce(F.col("fact_rows"), F.lit(0)).cast("bigint")
    return j.select("claim_category", "staged_rows", "staged_payment", rows.alias("fact_rows"),
                    "fact_payment", (rows - F.col("staged_rows")).alias("extra_rows"))


def fact_dates_missing_from_calendar(fact: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Fact start dates with no row in the date dimension."""
    days = fact.groupBy("claims_start_date").agg(F.count(F.lit(1)).alias("claim_rows"))
    cal = date_dim.select(F.col("date_actual").alias("claims_start_date"))
    return days.join(cal, "claims_start_date", "left_anti")


def claim_dates_out_of_order(inpatient: DataFrame, carrier: DataFrame) -> DataFrame:
    """Staged claims whose end precedes start, or discharge precedes admission."""
    cols = ["claim_id", "segment", "claims_start_date", "claims_end_date"]
    end_first = F.col("claims_end_date") < F.col("claims_start_date")
    parts = [
        inpatient.where(end_first).select(F.lit("Inpatient").alias("claim_category"), *cols,
                                          F.lit("end_before_start").alias("problem")),
        inpatient.where(F.col("discharge_date") < F.col("admission_date")).select(
            F.lit("Inpatient").alias("claim_category"), *cols,
            F.lit("discharge_before_admission").alias("problem")),
        carrier.where(end_first).select(F.lit("Carrier").alias("claim_category"), *cols,
                                        F.lit("end_before_start").alias("problem")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def late_landed_claims(inpatient: DataFrame, carrier: DataFrame, days: int = 365) -> DataFrame:
    """Claims landing long after service, per category and UTC landing month.

    ``inpatient`` and ``carrier`` are staged with the raw ``landed_at`` carried.
    """
    cols = ["claims_start_date", "program_payment_amt", "landed_at"]
    rows = (inpatient.select(F.lit("Inpatient").alias("claim_category"), *cols)
            .unionByName(carrier.select(F.lit("Carrier").alias("claim_category"), *cols))
            .where(F.col("claims_start_date").isNotNull()))
    landed_day = utc_date("landed_at")
    rows = rows.select("claim_category", "program_payment_amt",
                       month_start(landed_day).alias("landed_month"),
                       F.datediff(landed_day, F.col("claims_start_date")).cast("bigint")
                       .alias("lag"))
    late = F.col("lag") >= F.lit(days)
    return rows.groupBy("claim_category", "landed_month").agg(
        F.count(F.lit(1)).alias("claim_rows"), F.count(F.when(late, 1)).alias("late_rows"),
        F.coalesce(F.sum(F.when(late, F.col("program_payment_amt"))), F.lit(0.0))
        .alias("late_payment"),
        F.max("lag").alias("max_lag"))


def snapshot_per_patient_year(beneficiary_years: DataFrame) -> DataFrame:
    """One staged snapshot row per patient and year (ties broken as for the latest row)."""
    return latest_per_key(beneficiary_years, ["patient_id", "snapshot_year"], [])


def claims_with_snapshot_demographics(fact: DataFrame, beneficiary_years: DataFrame,
                                      hot: DataFrame | None = None) -> DataFrame:
    """Each fact claim with state and gender from the snapshot of its own year."""
    snap = snapshot_per_patient_year(beneficiary_years).select(
        "patient_id", F.col("snapshot_year").alias("_year"),
        F.col("state_code").alias("snapshot_state_code"),
        F.col("gender").alias("snapshot_gender"))
    f = fact.select("medical_claim_pk", "patient_id", "claims_start_date",
                    F.col("state_code").alias("latest_state_code"),
                    F.year("claims_start_date").cast("string").alias("_year"))
    j = join_unique(f, snap, ["patient_id", "_year"], "left", hot=hot, hot_on=["patient_id"])
    moved = F.coalesce(F.col("latest_state_code").isNotNull()
                       & F.col("snapshot_state_code").isNotNull()
                       & (F.col("latest_state_code") != F.col("snapshot_state_code")), F.lit(False))
    return j.select("medical_claim_pk", "patient_id", "claims_start_date", "latest_state_code",
                    "snapshot_state_code", "snapshot_gender", moved.alias("moved"))


def beneficiary_state_changes(beneficiary_years: DataFrame) -> DataFrame:
    """Patients whose state differs between consecutive snapshot years they appear in."""
    states = (beneficiary_years.where(F.col("state_code").isNotNull())
              .select("patient_id", "snapshot_year", "state_code"))
    # A patient has a few snapshots, so they are compared within one row.
    seen = states.groupBy("patient_id").agg(F.collect_set(F.struct("snapshot_year", "state_code")).alias("seen"))
    to = seen.select("patient_id", "seen", F.explode("seen").alias("to"))
    earlier = F.filter("seen", lambda s: s.snapshot_year < F.col("to.snapshot_year"))
    to = to.withColumn("from_year", F.array_max(F.transform(earlier, lambda s: s.snapshot_year)))
    moved = F.filter("seen", lambda s: (s.snapshot_year == F.col("from_year")) & (s.state_code != F.col("to.state_code")))
    return to.select("patient_id", "from_year", F.col("to.snapshot_year").alias("to_year"), F.explode(moved).alias("from"),
                     F.col("to.state_code").alias("to_state")).select(
        "patient_id", "from_year", "to_year", F.col("from.state_code").alias("from_state"), "to_state")


# Carrier line fields read as amounts, with their names in the line-item table.
LINE_AMOUNTS = [("line_nch_pmt_amt", "payment_amt"), ("line_bene_ptb_ddctbl_amt", "deductible_amt"),
                ("line_coinsrnc_amt", "coinsurance_amt"),
                ("line_bene_prmry_pyr_pd_amt", "primary_payer_paid_amt"),
                ("line_alowd_chrg_amt", "allowed_charge_amt")]


def carrier_line_items(carrier_raw: DataFrame) -> DataFrame:
    """Every present carrier line item (1 to 3) as its own row.

    A generator over one scan: each raw row yields an array of up to three line
    structs; absent lines and lines with untypable amounts or NPI are filtered out.
    """
    lines = []
    for n in CARRIER_LINES:
        present = F.lit(False)
        for f in CARRIER_LINE_FIELDS:
            present = present | F.col(f"{f}_{n}").isNotNull()
        valid = is_valid_integer(f"prf_physn_npi_{n}")
        for raw, _ in LINE_AMOUNTS:
            valid = valid & is_valid_amount(f"{raw}_{n}")
        item = F.struct(
            F.lit(n).cast("bigint").alias("line_number"),
            integer_text(f"prf_physn_npi_{n}").alias("provider_npi"),
            F.col(f"hcpcs_cd_{n}").alias("procedure_code"),
            F.col(f"line_icd9_dgns_cd_{n}").alias("line_diagnosis_code"),
            *[amount_or_zero(f"{raw}_{n}").alias(name) for raw, name in LINE_AMOUNTS])
        lines.append(F.when(present & valid, item))
    rows = carrier_raw.where(F.col("desynpuf_id").isNotNull() & F.col("clm_id").isNotNull())
    exploded = rows.select(F.col("desynpuf_id").alias("patient_id"),
                           F.col("clm_id").alias("claim_id"),
                           F.col("file_part").alias("snapshot_batch"),
                           F.explode(F.filter(F.array(*lines), lambda x: x.isNotNull()))
                           .alias("li"))
    return exploded.select("patient_id", "claim_id", "snapshot_batch", "li.line_number",
                           "li.provider_npi", "li.procedure_code", "li.line_diagnosis_code",
                           *[f"li.{name}" for _, name in LINE_AMOUNTS])


def profile_raw_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and distinct values of every column of the given raw tables.

    Each table is unpivoted to (column, value) pairs in its scan; one aggregate per
    (column, value) with map-side combining gives both the NULL count and the
    distinct count, so no column's values are ever gathered in one place.
    """
    parts = []
    for name, df in tables.items():
        cells = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in df.columns]))
        parts.append(df.select(F.lit(name).alias("table_name"), cells.alias("cell"))
                     .select("table_name", "cell.column_name", "cell.value"))
    cells = parts[0]
    for p in parts[1:]:
        cells = cells.unionByName(p)
    per_value = cells.groupBy("table_name", "column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("table_name", "column_name").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("null_count"),
        F.count("value").cast("bigint").alias("distinct_count"))


def repeated_raw_claim_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact repeated raw claim rows per source, compared on every raw column.

    One row per source: rows, distinct_rows, repeated_groups (distinct rows that occur
    more than once) and extra_rows (rows beyond the first copy), which the fact keeps.
    """
    parts = []
    for source, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(groups.agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
            F.count(F.when(F.col("n") > 1, 1)).cast("bigint").alias("repeated_groups"))
            .select(F.lit(source).alias("source"), "rows", "distinct_rows", "repeated_groups",
                    (F.col("rows") - F.col("distinct_rows")).alias("extra_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_month_partition_profile(stored_fact: DataFrame) -> DataFrame:
    """Rows, payment and data files per stored month partition of the fact.

    ``stored_fact`` is the month-partitioned table as read back, with its month
    column; file names come from the scan's file metadata, so no listing is needed.
    """
    return (stored_fact.select("claim_month", "program_payment_amt",
                               F.col("_metadata.file_path").alias("_file"))
            .groupBy("claim_month")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.sum("program_payment_amt").alias("total_payment"),
                 F.countDistinct("_file").alias("file_count")))


def strict_staging_failures(tables: dict[str, DataFrame]) -> DataFrame:
    """Fields that would fail a strict load, per raw source: one row per failing field.

    ``tables`` maps the sources of :data:`staging.SOURCE_CHECKS` to their raw tables. Each is
    scanned once by one aggregate that counts all its fields together.
    """
    reports = []
    for source, raw in tables.items():
        checks, claim = SOURCE_CHECKS[source]
        counts = require_keys(raw, *(["desynpuf_id"] + ([claim] if claim else []))).agg(
            F.count(F.lit(1)).alias("source_rows"),
            F.count_if(~row_is_clean(checks)).alias("source_failing_rows"),
            *[F.count_if(~row_is_clean([check])).alias(check[0]) for check in checks])
        fields = F.array(*[F.struct(F.lit(field).alias("field"), F.lit(REASONS[kind]).alias("reason"),
                                    F.col(field).alias("failing_rows")) for field, kind in checks])
        reports.append(counts.select(F.lit(source).alias("source"), F.explode(fields).alias("f"),
                                     "source_failing_rows", "source_rows"))
    return union_parts(reports).where("f.failing_rows > 0").select(
        "source", "f.field", "f.reason", "f.failing_rows", "source_failing_rows", "source_rows")


def provider_dim_orphans(inpatient: DataFrame, carrier: DataFrame, provider_dim: DataFrame) -> DataFrame:
    """Physicians on claims in the fact's window that the dimension lacks, and the reverse.

    The staged claims carry the raw NPIs that staging leaves out: ``ot_physn_npi`` and
    ``prf_physn_npi_2`` and ``_3``. A claim naming a physician twice counts once.
    """
    def named(claims: DataFrame, typed: list[str], raw: list[str]) -> DataFrame:
        npis = F.array(*typed, *[F.when(is_valid_integer(c), integer_text(c)) for c in raw])
        return filter_date_window(claims, "claims_start_date", *FACT_WINDOW).select(
            F.explode(F.array_distinct(npis)).alias("provider_npi"))

    counts = union_parts([
        named(inpatient, ["attending_physician_npi", "operating_physician_npi"], ["ot_physn_npi"]),
        named(carrier, ["provider_physician_npi"], ["prf_physn_npi_2", "prf_physn_npi_3"]),
    ]).where("provider_npi IS NOT NULL").groupBy("provider_npi").agg(F.count(F.lit(1)).alias("claim_rows"))
    known = provider_dim.select("provider_npi", F.lit(True).alias("known"))
    both = counts.join(known, "provider_npi", "full")
    return both.where("known IS NULL OR claim_rows IS NULL").select(
        "provider_npi", F.when(F.col("known"), "not_in_window").otherwise("not_in_dimension").alias("problem"),
        F.coalesce("claim_rows", F.lit(0)).cast("bigint").alias("claim_rows"))
