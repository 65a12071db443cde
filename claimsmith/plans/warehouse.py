"""Jobs that write the warehouse: quarantine, gold tables, checks, views, extracts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.operators.relational import union_parts
from claimsmith.plans import analytics, audits, staging
from claimsmith.plans.models import ClaimsModels
from claimsmith.plans.versions import point_table
from claimsmith.schemas import FACT_COLUMNS, FACT_SCHEMA
from claimsmith.sources.tables import RawTables
from claimsmith.sources.sinks import (
    read_month_partitioned, write_month_partitioned, write_table,
)

FACT_TABLE = "fct_medical_claims"
PROVIDER_TABLE = "dim_providers"
DATE_TABLE = "dim_date"


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of one warehouse: bronze, quarantine, gold, checks, extracts."""

    root: str

    def path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    @property
    def bronze(self) -> str:
        return f"{self.root.rstrip('/')}/bronze_store"

    def gold(self, name: str) -> str:
        return self.path("gold", name)


def quarantine_source(raw: DataFrame, source: str, wh: Warehouse) -> DataFrame:
    """Store one source's rejected raw rows; returns the report of their bad fields.

    The raw table is scanned once; the field report is derived from the stored
    rejected rows, which are few, instead of rescanning.
    """
    spark = raw.sparkSession
    path = wh.path("quarantine", f"{source}_rows")
    write_table(staging.rejected_rows(raw, source), path)
    checks, claim = staging.SOURCE_CHECKS[source]
    rejected = spark.read.schema(raw.schema).parquet(path)
    return staging.bad_fields(rejected, source, checks, claim)


def quarantine_bad_rows(models: ClaimsModels, wh: Warehouse) -> None:
    """Store the raw rows staging leaves out, and a report of their untypable fields."""
    reports = [quarantine_source(raw, source, wh)
               for source, raw in (("beneficiary", models.beneficiary_raw),
                                   ("inpatient", models.inpatient_raw),
                                   ("carrier", models.carrier_raw))]
    write_table(reports[0].unionByName(reports[1]).unionByName(reports[2]),
                wh.path("quarantine", "bad_fields"))


def stage_with_quarantine(raw: DataFrame, source: str, staged: DataFrame,
                          wh: Warehouse) -> DataFrame:
    """Quarantine a source's bad rows (and their field report), then return its staging."""
    write_table(quarantine_source(raw, source, wh),
                wh.path("quarantine", f"{source}_bad_fields"))
    return staged


def write_fact(models: ClaimsModels, wh: Warehouse) -> None:
    """Replace the whole month-partitioned fact."""
    write_month_partitioned(models.fact.select(*FACT_COLUMNS), wh.gold(FACT_TABLE))


def read_fact(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_month_partitioned(spark, wh.gold(FACT_TABLE)).select(*FACT_COLUMNS)


def run_fact_checks(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Run the three checks on the written fact, storing failing rows and the summary.

    The stored fact is scanned twice: once for repeated keys (an aggregate) and
    once for the row-level checks together (NULL key, payment out of range), whose
    failing rows go to one table partitioned by check name. The summary counts the
    stored failing rows.
    """
    fact = read_fact(spark, wh)
    unique_path = wh.path("checks", "unique_medical_claim_pk")
    rows_path = wh.path("checks", "row_failures")
    unique = audits.check_unique_claim_key(fact)
    rows = audits.row_check_failures(fact)
    write_table(unique, unique_path)
    rows.write.mode("overwrite").partitionBy("check_name").parquet(rows_path)
    # A clean fact leaves no data files in the partitioned table, so read by schema.
    failing = (spark.read.schema(unique.schema).parquet(unique_path)
               .select(F.lit("unique_medical_claim_pk").alias("check_name"))
               .unionByName(spark.read.schema(rows.schema).parquet(rows_path)
                            .select("check_name")))
    counts = failing.groupBy("check_name").agg(F.count(F.lit(1)).alias("failures"))
    names = spark.createDataFrame([(n,) for n in audits.CHECK_NAMES], "check_name string")
    summary = names.join(counts, "check_name", "left").select(
        "check_name", F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
        (F.coalesce(F.col("failures"), F.lit(0)) == 0).alias("passed"))
    write_table(summary, wh.path("checks", "summary"))
    return spark.read.parquet(wh.path("checks", "summary"))


def build_claims_fact(models: ClaimsModels, wh: Warehouse) -> DataFrame:
    """Quarantine bad rows, write the fact, check it; returns the stored fact."""
    quarantine_bad_rows(models, wh)
    write_fact(models, wh)
    run_fact_checks(models.spark, wh)
    return read_fact(models.spark, wh)


def build_provider_dim(models: ClaimsModels, wh: Warehouse) -> DataFrame:
    """Write the provider dimension (replaced each run) and return it as stored."""
    write_table(models.provider_dim, wh.gold(PROVIDER_TABLE))
    return models.spark.read.parquet(wh.gold(PROVIDER_TABLE))


def build_date_dim(models: ClaimsModels, wh: Warehouse) -> DataFrame:
    write_table(models.date_dim(), wh.gold(DATE_TABLE))
    return models.spark.read.parquet(wh.gold(DATE_TABLE))


def check_fact_quality_on_store(models: ClaimsModels, wh: Warehouse) -> DataFrame:
    """Build and write the fact, then run its checks against the written table."""
    write_fact(models, wh)
    return run_fact_checks(models.spark, wh)


# The dashboard's question tables and the queries that fill them from the fact.
DASHBOARD_EXTRACTS = {
    "spend_by_state": analytics.spend_by_state,
    "avg_payment_by_diagnosis": analytics.avg_payment_by_diagnosis,
    "patient_cost_trend": analytics.patient_cost_trend,
    "cost_by_age": analytics.cost_by_age,
    "top_diagnoses": analytics.top_diagnoses,
}


def publish_dashboard_extracts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Write every dashboard extract from the stored fact; one row per extract.

    Each extract is written (replacing the previous one) and its row count is read
    back from the written table with a cheap count over its small result.
    """
    fact = read_fact(spark, wh)
    counts = None
    for name, query in DASHBOARD_EXTRACTS.items():
        path = wh.path("extracts", name)
        write_table(query(fact), path)
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("extract_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def store_silver(models: ClaimsModels, wh: Warehouse) -> ClaimsModels:
    """Stage the raw tables once into stored silver tables; models built on them.

    Typing and validating raw rows is the costly per-row work, so it runs once per
    refresh; the views, the fact and the provider dimension then read the stored
    silver tables. So do the current patients, whose stored number also tells how to join them.
    """
    spark = models.spark
    staged = {"stg_beneficiary_year": models.beneficiary_years,
              "stg_inpatient": models.inpatient, "stg_carrier": models.carrier}
    for name, df in staged.items():
        write_table(df, wh.path("silver", name))
    read = {name: spark.read.parquet(wh.path("silver", name)) for name in staged}
    stored = models.with_staged(read["stg_beneficiary_year"], read["stg_inpatient"],
                                read["stg_carrier"])
    path = wh.path("silver", "stg_beneficiaries")
    write_table(stored.patients, path)
    return stored.with_patients(spark.read.schema(stored.patients.schema).parquet(path))


# The published silver views: the stored table each one reads, and its rows.
SILVER_VIEWS = {
    "stg_beneficiary_2008": ("stg_beneficiary_year", "snapshot_year = '2008'"),
    "stg_beneficiary_2009": ("stg_beneficiary_year", "snapshot_year = '2009'"),
    "stg_beneficiary_2010": ("stg_beneficiary_year", "snapshot_year = '2010'"),
    "stg_beneficiaries": ("stg_beneficiaries", "true"),
    "stg_inpatient": ("stg_inpatient", "true"),
    "stg_carrier_a": ("stg_carrier", "snapshot_batch = 'A'"),
    "stg_carrier_b": ("stg_carrier", "snapshot_batch = 'B'"),
    "stg_carrier": ("stg_carrier", "true"),
}


def _files(path: str) -> str:
    """Stored Parquet files as a relation in SQL."""
    return "parquet.`" + path.replace("`", "``") + "`"


def publish_silver_views(spark: SparkSession, wh: Warehouse, namespace: str = "silver") -> DataFrame:
    """Create or replace a catalog view over the stored silver tables per staged model.

    Views are named ``{namespace}.{view}`` and outlive the session where the catalog
    does. One row per view with its row count.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    counts = None
    for name, (table, rows) in SILVER_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS "
                  f"SELECT * FROM {_files(wh.path('silver', table))} WHERE {rows}")
        part = spark.table(f"{namespace}.{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("view_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def name_gold_tables(models: ClaimsModels, wh: Warehouse, namespace: str = "gold") -> None:
    """Let ``{namespace}.{table}`` show each stored gold table, one catalog statement each."""
    spark = models.spark
    point_table(spark, f"{namespace}.{FACT_TABLE}", wh.gold(FACT_TABLE), FACT_SCHEMA)
    for name, df in ((PROVIDER_TABLE, models.provider_dim), (DATE_TABLE, models.date_dim())):
        point_table(spark, f"{namespace}.{name}", wh.gold(name), df.schema)


def publish_gold_tables(models: ClaimsModels, wh: Warehouse, namespace: str = "gold") -> DataFrame:
    """Store the fact and both dimensions, publish them by name and list their columns."""
    spark = models.spark
    write_fact(models, wh)
    build_provider_dim(models, wh)
    build_date_dim(models, wh)
    name_gold_tables(models, wh, namespace)
    listed = []
    for name in (FACT_TABLE, PROVIDER_TABLE, DATE_TABLE):
        table = spark.table(f"{namespace}.{name}")
        columns = F.array(*[F.struct(F.lit(at).cast("bigint").alias("position"), F.lit(f.name).alias("column_name"),
                                     F.lit(f.dataType.simpleString()).alias("data_type"))
                            for at, f in enumerate(table.schema, 1)])
        listed.append(table.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.explode(columns).alias("c"), "row_count"))
    return union_parts(listed).select("table_name", "c.position", "c.column_name", "c.data_type", "row_count")


def stage_strictly(models: ClaimsModels, wh: Warehouse) -> DataFrame:
    """Stage only raw tables whose every checked field can be typed; report the others.

    A table with a failing field is refused before any of its rows is written.
    """
    spark = models.spark
    path = wh.path("quarantine", "strict_failures")
    write_table(audits.strict_staging_failures({
        "beneficiary": models.beneficiary_raw, "inpatient": models.inpatient_raw,
        "carrier": models.carrier_raw}), path)
    report = spark.read.parquet(path)
    refused = {row.source for row in report.select("source").distinct().collect()}
    for source, name, staged in (("beneficiary", "stg_beneficiary_year", models.beneficiary_years),
                                 ("inpatient", "stg_inpatient", models.inpatient),
                                 ("carrier", "stg_carrier", models.carrier)):
        if source not in refused:
            write_table(staged, wh.path("silver", name))
    return report


def refresh(tables: RawTables, wh: Warehouse, database: str = "bronze",
            silver: str = "silver", gold: str = "gold") -> DataFrame:
    """The whole refresh; one row per gold table with its rows and failing checks.

    Lands new archives into the bronze store (finished objects are never landed
    again, so a rerun lands nothing), registers missing raw tables, quarantines bad
    raw rows, stages once into stored silver tables and publishes views over them,
    writes the fact (month-partitioned) and both dimensions from silver, publishes
    them by name, then checks the written fact.
    """
    from claimsmith.sources import archives
    spark = tables.spark
    archives.land_archives(spark, tables.landing_files, tables.landed_objects, wh.bronze)
    archives.register_bronze_tables(spark, wh.bronze, tables.landed_objects, database)
    raw_models = ClaimsModels.from_tables(tables)
    quarantine_bad_rows(raw_models, wh)
    models = store_silver(raw_models, wh)
    publish_silver_views(spark, wh, silver)
    write_fact(models, wh)
    build_provider_dim(models, wh)
    build_date_dim(models, wh)
    name_gold_tables(models, wh, gold)
    checks = run_fact_checks(spark, wh)
    failed = checks.agg(F.count(F.when(~F.col("passed"), 1)).cast("bigint").alias("checks_failed"))
    parts = []
    for name in (FACT_TABLE, PROVIDER_TABLE, DATE_TABLE):
        stored = read_fact(spark, wh) if name == FACT_TABLE else spark.read.parquet(wh.gold(name))
        parts.append(stored.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count"))
    counts = parts[0].unionByName(parts[1]).unionByName(parts[2])
    fact_failed = failed.select(F.lit(FACT_TABLE).alias("table_name"), "checks_failed")
    return (counts.join(fact_failed, "table_name", "left")
            .select("table_name", "row_count",
                    F.coalesce(F.col("checks_failed"), F.lit(0)).cast("bigint")
                    .alias("checks_failed")))
