"""Months whose claim payments fall outside what earlier months lead one to expect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.functions import month_start

# Expected share of payments below each bound.
LOW, HIGH = 0.05, 0.95
# A month has shifted when more than this share of its payments lies outside the bounds.
SHIFTED = 0.2
# Size of a quantile sketch; at 2,000 a rank is off by about 0.2 percent of the payments.
SKETCH_SIZE = 2000


def _store_months(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").partitionBy("start_month").option("partitionOverwriteMode", "dynamic").parquet(path)


def judge_months(payments: DataFrame, store: str) -> DataFrame:
    """Compare new months with all earlier ones and remember them for later months.

    ``payments`` has claim_category, start_month and program_payment_amt, each month whole. A
    mergeable quantile sketch per month and category goes to ``store``, and so do the bounds
    that the sketches of earlier months give; no older claim is read again. Judging a month
    anew replaces its sketch and bounds. NaN payments are left out.
    """
    spark = payments.sparkSession
    rows = payments.where(~F.isnan("program_payment_amt"))
    sketches = rows.groupBy("claim_category", "start_month").agg(
        F.kll_sketch_agg_double("program_payment_amt", SKETCH_SIZE).alias("sketch"))
    _store_months(sketches, f"{store}/sketches")
    stored = spark.read.schema(sketches.schema).parquet(f"{store}/sketches")  # a row per month and category
    earlier = stored.select("claim_category", "sketch", F.col("start_month").alias("_before"))
    months = rows.select("claim_category", "start_month").distinct()
    merged = months.join(earlier, "claim_category").where("_before < start_month").groupBy(
        "claim_category", "start_month").agg(F.kll_merge_agg_double("sketch").alias("sketch"))
    bounds = merged.select("claim_category", "start_month", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(rank)).alias(name)
        for name, rank in (("lower_bound", LOW), ("upper_bound", HIGH))])
    # Sketches keep a random sample, so the bounds are stored before anything is counted by them.
    _store_months(bounds, f"{store}/bounds")
    bounds = spark.read.schema(bounds.schema).parquet(f"{store}/bounds")
    pay = F.col("program_payment_amt")
    outside = F.count(F.when((pay < F.col("lower_bound")) | (pay > F.col("upper_bound")), 1))
    return (rows.join(F.broadcast(bounds), ["claim_category", "start_month"], "left")
            .groupBy("claim_category", "start_month", "lower_bound", "upper_bound")
            .agg(F.count(F.lit(1)).alias("claim_rows"), outside.alias("outside_rows"))
            .select("claim_category", "start_month", "claim_rows", "lower_bound", "upper_bound", "outside_rows",
                    (F.col("outside_rows") > SHIFTED * F.col("claim_rows")).alias("shifted")))


def flag_payment_shifts(fact: DataFrame, store: str, known_until: dt.date) -> DataFrame:
    """Judge the months before a day, then those from it on as they would come in later."""
    payments = fact.select("claim_category", month_start("claims_start_date").alias("start_month"), "program_payment_amt")
    first = judge_months(payments.where(F.col("start_month") < F.lit(known_until)), store)
    return first.unionByName(judge_months(payments.where(F.col("start_month") >= F.lit(known_until)), store))
