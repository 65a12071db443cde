"""Structured Streaming versions of the fact build, the state totals, the cost trend
and the archive landing.

Claim files are read as they arrive; patients and the diagnosis lookup are static
tables joined to every micro-batch. Progress lives in each query's checkpoint
folder, so a restarted query resumes where it stopped: file sinks commit each batch
exactly once, and every ``foreachBatch`` writer is idempotent for a replayed batch.
All queries here run with ``availableNow`` (process what has arrived, then stop),
which is how a scheduled refresh drives them; ``trigger`` can be changed to run
them continuously.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimsmith.functions import period_start
from claimsmith.plans import marts, staging
from claimsmith.schemas import FACT_COLUMNS
from claimsmith.sources.sinks import with_claim_month


def table_stream(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (a folder of files, or one file) as a stream of arriving files."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(jpath).isDirectory():
        return read_stream(spark, path, schema, None, max_files_per_trigger)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return read_stream(spark, parent, schema, name, max_files_per_trigger)


def read_stream(spark: SparkSession, folder: str, schema: T.StructType,
                file_pattern: str | None = None, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """A Parquet folder as a stream of arriving files, optionally only matching names."""
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


@dataclass
class ClaimStreams:
    """Arriving raw claims and the static tables they are joined with.

    ``hot_patients`` lists patients with very many claims, whose claims are spread over
    several tasks where patients are too many to be broadcast.
    """

    inpatient: DataFrame
    carrier: DataFrame
    patients: DataFrame
    lookup: DataFrame
    hot_patients: DataFrame | None = None

    def staged(self) -> tuple[DataFrame, DataFrame]:
        return staging.stage_inpatient(self.inpatient), staging.stage_carrier(self.carrier)

    def fact(self) -> DataFrame:
        """Each arriving claim staged, windowed, joined and keyed as in the batch fact."""
        inp, car = self.staged()
        return marts.build_claims_fact(inp, car, self.patients, self.lookup,
                                       hot_patients=self.hot_patients).select(*FACT_COLUMNS)

    def bad_fields(self) -> DataFrame:
        inp = staging.bad_fields(staging.require_keys(self.inpatient, "desynpuf_id", "clm_id"),
                                 "inpatient", staging.INPATIENT_CHECKS, "clm_id")
        car = staging.bad_fields(staging.require_keys(self.carrier, "desynpuf_id", "clm_id"),
                                 "carrier", staging.CARRIER_CHECKS, "clm_id")
        return inp.unionByName(car)


def _run(*writers) -> None:
    """Start all queries, then wait for them, so that none depends on another's end."""
    for query in [writer.trigger(availableNow=True).start() for writer in writers]:
        query.awaitTermination()


def stream_claims_fact(streams: ClaimStreams, fact_path: str, quarantine_path: str,
                       checkpoint: str) -> None:
    """Append arriving claims to the month-partitioned fact; quarantine bad rows.

    Both sinks are file sinks: each micro-batch is committed once in the sink's
    log, so a restart after a failure appends no row twice.
    """
    fact = with_claim_month(streams.fact())
    _run(fact.writeStream.format("parquet").partitionBy("claim_month")
         .option("checkpointLocation", f"{checkpoint}/fact").option("path", fact_path),
         streams.bad_fields().writeStream.format("parquet")
         .option("checkpointLocation", f"{checkpoint}/quarantine")
         .option("path", quarantine_path))


def stream_spend_by_state(streams: ClaimStreams, totals_path: str, checkpoint: str) -> None:
    """Keep payment and claim count per state current; publish totals after each batch.

    The running aggregate lives in the query's state store; each batch rewrites the
    published table with the complete, current totals (one row per state), so a
    replayed batch publishes the same rows again.
    """
    totals = streams.fact().groupBy("state_code").agg(
        F.sum("program_payment_amt").alias("total_payment"),
        F.count(F.lit(1)).alias("claim_count"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(totals_path)

    _run(totals.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", f"{checkpoint}/state_totals"))


def stream_patient_cost_trend(streams: ClaimStreams, trend_path: str, checkpoint: str) -> None:
    """Monthly patient cost from arriving claims; late claims update their old month.

    The running aggregate lives in the query's state store; each batch publishes all
    months (one row a month), so a restart loses none even if the published table is gone.
    """
    monthly = streams.fact().groupBy(period_start("claims_start_date", "month").alias("period")).agg(
        F.sum("total_patient_cost").alias("total_cost"), F.count(F.lit(1)).alias("claim_count"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(trend_path)

    _run(monthly.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", f"{checkpoint}/cost_trend"))


def read_cost_trend(spark: SparkSession, trend_path: str) -> DataFrame:
    t = spark.read.parquet(trend_path)
    return t.select("period", "total_cost", (F.col("total_cost") / F.col("claim_count"))
                    .alias("avg_cost"), "claim_count")


def stream_land_archives(spark: SparkSession, archives: DataFrame, landed_objects: DataFrame,
                         store_root: str, checkpoint: str) -> None:
    """Land archives as they arrive, each micro-batch by the batch landing rules.

    Every batch sees what earlier batches landed through the store's landing log, so
    no (dataset, period) lands twice however the stream is split; a replayed batch
    is recognised by its batch id in the log and skipped. Files are taken in arrival
    order, and within a batch archives are ordered by ``modified_at``; deliveries are
    expected to arrive in that order, as a landing zone receives them.
    """
    from claimsmith.sources import archives as arc

    def land(batch: DataFrame, batch_id: int) -> None:
        run_id = f"batch-{batch_id:012d}"
        seen = arc.read_landing_log(spark, store_root).where(F.col("run_id") == run_id)
        if seen.limit(1).count():
            return
        arc.land_archives(spark, batch, landed_objects, store_root, run_id=run_id)

    _run(archives.writeStream.foreachBatch(land)
         .option("checkpointLocation", f"{checkpoint}/landing"))
