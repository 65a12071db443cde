"""Incremental jobs and streams: reruns change nothing, any batch split gives the batch answer."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimsmith.plans import analytics
from claimsmith.plans.models import ClaimsModels
from claimsmith.sources.tables import RawTables
from claimsmith.streaming.claims import (
    ClaimStreams, read_cost_trend, read_stream, stream_claims_fact, stream_patient_cost_trend,
    stream_spend_by_state,
)
from helpers import sorted_rows

def _same(a, b):
    assert sorted_rows(a.collect()) == sorted_rows(b.select(*a.columns).collect())


def _arriving(spark, raw, folder, parts=4):
    """Write a raw claim table as several files, oldest landings first."""
    day = F.floor(F.unix_micros("landed_at") / F.lit(86_400_000_000 * 400)).cast("long")
    bucket = F.pmod(day, F.lit(parts))
    for b in range(parts):
        raw.where(bucket == b).coalesce(1).write.mode("append").parquet(folder)
    return read_stream(spark, folder, raw.schema, max_files_per_trigger=1)


def test_streams_end_at_the_batch_answers(spark, odd_dir, scratch):
    t = RawTables(spark, odd_dir)
    m = ClaimsModels.from_dir(spark, odd_dir)

    def streams(tag):
        return ClaimStreams(_arriving(spark, t.inpatient_claims, f"{scratch}/src_{tag}/inp"),
                            _arriving(spark, t.carrier_claims, f"{scratch}/src_{tag}/car"),
                            m.patients, m.lookup)

    s = streams("fact")
    stream_claims_fact(s, f"{scratch}/fact", f"{scratch}/quarantine", f"{scratch}/ck_fact")
    stream_claims_fact(s, f"{scratch}/fact", f"{scratch}/quarantine", f"{scratch}/ck_fact")
    _same(spark.read.parquet(f"{scratch}/fact").drop("claim_month"), m.fact)
    assert spark.read.parquet(f"{scratch}/quarantine").count() == m.bad_fields().where(
        F.col("source") != "beneficiary").count()

    state = streams("state")
    stream_spend_by_state(state, f"{scratch}/state", f"{scratch}/ck_state")
    _same(spark.read.parquet(f"{scratch}/state"), analytics.spend_by_state(m.fact))
    stream_spend_by_state(state, f"{scratch}/state", f"{scratch}/ck_state")
    _same(spark.read.parquet(f"{scratch}/state"), analytics.spend_by_state(m.fact))

    trend = streams("trend")
    stream_patient_cost_trend(trend, f"{scratch}/trend", f"{scratch}/ck_trend")
    _same(read_cost_trend(spark, f"{scratch}/trend"), analytics.patient_cost_trend(m.fact))
    stream_patient_cost_trend(trend, f"{scratch}/trend", f"{scratch}/ck_trend")
    _same(read_cost_trend(spark, f"{scratch}/trend"), analytics.patient_cost_trend(m.fact))


def test_a_stream_spreads_the_claims_of_hot_patients(spark, odd_dir, scratch, monkeypatch):
    """With no patient table small enough to broadcast and hot patients from 50 claims on."""
    from claimsmith.operators import joins
    monkeypatch.setattr(joins, "UNIQUE_BROADCAST_MAX_ROWS", 0)
    m = ClaimsModels.from_dir(spark, odd_dir)
    m.rows_per_task = 50
    assert m.hot_patients.count() > 0
    tables = RawTables(spark, odd_dir)
    parts = [read_stream(spark, odd_dir, getattr(tables, name).schema, f"{name}.parquet") for name in ("inpatient_claims", "carrier_claims")]
    stream_claims_fact(ClaimStreams(*parts, m.patients, m.lookup, m.hot_patients), f"{scratch}/fact", f"{scratch}/bad", f"{scratch}/ck")
    _same(spark.read.parquet(f"{scratch}/fact").drop("claim_month"), ClaimsModels.from_dir(spark, odd_dir).fact)
