"""Invariants of the models, tolerances of the sketches, and the shape of the plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimsmith import queries as q
from claimsmith.plans import analytics
from claimsmith.plans.models import ClaimsModels
from claimsmith.sources.sinks import read_date_range, write_month_partitioned
from helpers import sorted_rows


@pytest.fixture(scope="module")
def models(spark, sf001):
    return ClaimsModels.from_dir(spark, sf001)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_patient_join_keeps_row_count(models):
    from claimsmith.operators.relational import filter_date_window
    from claimsmith.plans.marts import conformed_claims
    claims = filter_date_window(conformed_claims(models.inpatient, models.carrier),
                                "claims_start_date")
    dup_free_lookup = models.lookup.dropDuplicates(["icd9_code"])
    fact = ClaimsModels(models.beneficiary_raw, models.inpatient_raw, models.carrier_raw,
                        dup_free_lookup).fact
    assert fact.count() == claims.count()


def test_one_current_row_per_patient(models):
    p = models.patients
    assert p.count() == p.select("patient_id").distinct().count()


def test_totals_equal_the_fact(models):
    fact = models.fact
    n, pay, cost = fact.agg(F.count(F.lit(1)), F.sum("program_payment_amt"),
                            F.sum("total_patient_cost")).first()
    s = analytics.spend_by_state(fact).agg(F.sum("claim_count"), F.sum("total_payment")).first()
    t = analytics.patient_cost_trend(fact).agg(F.sum("claim_count"), F.sum("total_cost")).first()
    a = analytics.cost_by_age(fact).agg(F.sum("claim_count")).first()
    assert s[0] == n and t[0] == n and a[0] == n
    assert s[1] == pytest.approx(pay, nan_ok=True) and t[1] == pytest.approx(cost, nan_ok=True)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    m = ClaimsModels.from_dir(spark, sf001)
    shuffled = ClaimsModels(m.beneficiary_raw.repartition(7), m.inpatient_raw.repartition(5),
                            m.carrier_raw.repartition(11), m.lookup_raw.repartition(3))
    assert sorted_rows(analytics.spend_by_state(m.fact).collect()) == sorted_rows(
        analytics.spend_by_state(shuffled.fact).collect())
    assert sorted_rows(m.patients.collect()) == sorted_rows(shuffled.patients.collect())


def test_fact_plan_prunes_pushes_and_broadcasts_lookup(models):
    plan = _plan(models.fact)
    assert "PushedFilters: [IsNotNull(desynpuf_id), IsNotNull(clm_id)]" in plan
    assert "line_nch_pmt_amt_2" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "BatchEvalPython" not in plan


def test_latest_patient_row_is_a_partial_aggregate(models):
    plan = _plan(models.patients)
    assert "partial_max" in plan
    assert "Window" not in plan


def test_date_range_reads_only_overlapping_months(spark, models, scratch):
    path = f"{scratch}/fact"
    write_month_partitioned(models.fact, path)
    df = read_date_range(spark, path, "2009-01-15", "2009-02-10")
    plan = df._jdf.queryExecution().executedPlan().toString()
    part_filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "claim_month" in part_filters
    assert "2009-01-01" in part_filters and "2009-02-01" in part_filters
    want = models.fact.where(F.col("claims_start_date").between("2009-01-15", "2009-02-10"))
    assert df.count() == want.count()


def test_approx_distinct_within_five_percent(spark, sf001, models):
    got = {r.state_code: r.approx_patients for r in
           q.approx_patients_by_state(spark, sf001).collect()}
    exact = {r.state_code: r.n for r in models.fact.groupBy("state_code").agg(
        F.countDistinct("patient_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n
    months = {r.month: r.approx_patients for r in
              q.approx_monthly_active_patients(spark, sf001).collect()}
    assert len(months) == 36


def test_approx_quantiles_are_values_of_the_right_rank(spark, sf001, models):
    got = q.approx_payment_quantiles_by_category(spark, sf001).collect()
    fact = models.fact.where(~F.isnan("program_payment_amt"))
    for r in got:
        vals = sorted(x[0] for x in fact.where(
            (F.col("claim_category") == r.claim_category)
            & (F.year("claims_start_date") == r.year)).select("program_payment_amt").collect())
        n = len(vals)
        assert r.claim_count == n
        for qv, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert est in vals
            lo = vals.index(est) + 1
            hi = n - vals[::-1].index(est)
            target = qv * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_frequent_codes_cover_the_threshold(spark, sf001, models):
    got = {r.primary_diagnosis_code: r.approx_rows
           for r in q.frequent_diagnosis_codes(spark, sf001).collect()}
    n = models.fact.count()
    exact = {r.primary_diagnosis_code: r.c for r in models.fact.where(
        F.col("primary_diagnosis_code").isNotNull()).groupBy("primary_diagnosis_code").agg(
        F.count(F.lit(1)).alias("c")).collect()}
    for code, c in exact.items():
        if c >= 0.01 * n:
            assert code in got
        if c < 0.009 * n:
            assert code not in got
    for code, est in got.items():
        assert abs(est - exact[code]) <= 0.001 * n


def test_month_profile_counts_the_stored_months(spark, sf001, models):
    prof = {r.claim_month: r for r in q.fact_month_partition_profile(spark, sf001).collect()}
    want = {r.m: r.n for r in models.fact.groupBy(F.trunc("claims_start_date", "month").alias("m"))
            .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert {k: v.row_count for k, v in prof.items()} == want
    assert all(v.file_count >= 1 for v in prof.values())


def test_date_range_outside_the_data_is_empty(spark, models, scratch):
    path = f"{scratch}/fact"
    write_month_partitioned(models.fact, path)
    assert read_date_range(spark, path, "2015-01-01", "2015-02-28").count() == 0
    one_day = read_date_range(spark, path, "2009-02-28", "2009-03-01")
    want = models.fact.where(F.col("claims_start_date").between("2009-02-28", "2009-03-01"))
    assert one_day.count() == want.count()
