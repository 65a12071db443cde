"""Writers of gold tables and readers that prune the month-partitioned fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimsmith.functions import month_start
from claimsmith.schemas import FACT_MONTH_COLUMN, STORED_FACT_SCHEMA

# Upper bound on rows per written file, so a large task still writes files of
# bounded size.
MAX_ROWS_PER_FILE = 5_000_000


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store a table as Parquet, replacing it by default."""
    df.write.mode(mode).parquet(path)


def with_claim_month(fact: DataFrame, date_col: str = "claims_start_date") -> DataFrame:
    """Add the storage-only month column the fact is partitioned by."""
    return fact.withColumn(FACT_MONTH_COLUMN, month_start(date_col))


def write_month_partitioned(fact: DataFrame, path: str, date_col: str = "claims_start_date",
                            dynamic: bool = False, add: bool = False, grouped: bool = False) -> None:
    """Store the fact partitioned by month of ``date_col``.

    Rows are rebalanced on the month: adaptive execution keeps a month in one task
    while it is small and splits a large month into advisory-size chunks, so a busy
    month is written by many tasks and small data gives few files. Files are also
    capped in rows. ``dynamic`` replaces only the months present in ``fact`` and
    leaves other months untouched, ``add`` leaves all rows in place; otherwise the whole
    table is replaced. Rows read from a table stored by month are ``grouped`` already and
    are not moved again.
    """
    df = fact if FACT_MONTH_COLUMN in fact.columns else with_claim_month(fact, date_col)
    out = df if grouped else df.hint("rebalance", FACT_MONTH_COLUMN)
    writer = (out.write.mode("append" if add else "overwrite").partitionBy(FACT_MONTH_COLUMN)
              .option("maxRecordsPerFile", MAX_ROWS_PER_FILE))
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_stored(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A stored month-partitioned table, read by its schema when one is given.

    A table written from no rows has no data files, so its schema cannot be found
    from the files; reading by schema gives an empty table instead of an error.
    """
    return (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)


def read_month_partitioned(spark: SparkSession, path: str,
                           schema: T.StructType | None = STORED_FACT_SCHEMA) -> DataFrame:
    """The stored fact without its storage-only month column."""
    return read_stored(spark, path, schema).drop(FACT_MONTH_COLUMN)


def read_date_range(spark: SparkSession, path: str, start: str | dt.date,
                    end: str | dt.date, date_col: str = "claims_start_date",
                    schema: T.StructType | None = STORED_FACT_SCHEMA) -> DataFrame:
    """Stored fact rows with ``date_col`` in [start, end], reading only overlapping months.

    The month predicate is on the partition column, so the scan lists and opens
    only those month folders; the day predicate then trims the edge months.
    """
    s = dt.date.fromisoformat(str(start))
    e = dt.date.fromisoformat(str(end))
    df = read_stored(spark, path, schema)
    months = F.col(FACT_MONTH_COLUMN).between(F.lit(s.replace(day=1)).cast("date"),
                                              F.lit(e.replace(day=1)).cast("date"))
    days = F.col(date_col).between(F.lit(s).cast("date"), F.lit(e).cast("date"))
    return df.where(months & days).drop(FACT_MONTH_COLUMN)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a table was written there to the end, by the marker that Spark leaves last."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)
