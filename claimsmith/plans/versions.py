"""Published tables with versions: a new version is written beside the old one, then named.

The catalog entry of a table points to the folder of one version. Publishing writes a new folder
to the end and then moves the entry with one statement, so readers by name see one whole version
at any time, and a run that stops earlier leaves the previous one in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimsmith.schemas import FACT_COLUMNS, FACT_MONTH_COLUMN, FACT_SCHEMA, STORED_FACT_SCHEMA
from claimsmith.sources.sinks import read_stored, with_claim_month, write_month_partitioned


def point_table(spark: SparkSession, name: str, path: str, schema: T.StructType) -> None:
    """Let the table ``name`` show the Parquet files below ``path``; one statement if it exists.

    It has the columns of ``schema`` alone, without those that only name folders. Filters on
    the others still skip files by their statistics.
    """
    database, table = name.split(".")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "VIEW":
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            return
        spark.sql(f"DROP VIEW {name}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION '{path}'")


def shown_path(spark: SparkSession, name: str) -> str:
    """The folder that a table shows."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first().data_type


def version_path(root: str, number: int) -> str:
    return f"{root}/version_{number:06d}"


def publish_fact_version(spark: SparkSession, name: str, root: str, number: int, fact: DataFrame) -> None:
    """Write one version of the fact by month and let the table name show it.

    A fact with its month column was read from a table stored by month.
    """
    path = version_path(root, number)
    month = [c for c in fact.columns if c == FACT_MONTH_COLUMN]
    write_month_partitioned(fact.select(*FACT_COLUMNS, *month), path, grouped=bool(month))
    point_table(spark, name, path, FACT_SCHEMA)


def publish_fact_versions(fact: DataFrame, load_times: list[dt.datetime], arrived: str, root: str,
                          name: str = "gold.fct_medical_claims_versions") -> DataFrame:
    """Publish the fact as of each load time and then whole; one row per version.

    ``fact`` carries ``landed_at`` and is worked out and sorted into months once (stored in
    ``arrived``); the versions are copied from there without moving rows between tasks.
    """
    spark = fact.sparkSession
    write_month_partitioned(fact, arrived)
    rows = read_stored(spark, arrived, with_claim_month(fact).schema)
    times = [*load_times, None]
    for number, time in enumerate(times, 1):
        part = rows if time is None else rows.where(F.col("landed_at") < F.lit(time))
        publish_fact_version(spark, name, root, number, part)
    shown = shown_path(spark, name)
    listed = []
    for number, time in enumerate(times, 1):
        stored = read_stored(spark, version_path(root, number), STORED_FACT_SCHEMA)
        listed.append(stored.agg(F.count(F.lit(1)).alias("fact_rows"), F.coalesce(F.sum("program_payment_amt"), F.lit(0.0)).alias("total_payment")).select(
            F.lit(number).cast("bigint").alias("version"), F.lit(time).cast("timestamp").alias("loaded_before"), "fact_rows", "total_payment",
            F.lit(shown.endswith(version_path(root, number).rsplit("/", 1)[1])).alias("is_current")))
    out = listed[0]
    for part in listed[1:]:
        out = out.unionByName(part)
    return out
