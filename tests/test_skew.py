"""The skew-aware patient join gives the plain join's rows and spreads hot keys.

Keys and values below are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimsmith.operators import joins
from claimsmith.plans.expected_sql import FACT_SQL
from claimsmith.plans.models import ClaimsModels
from helpers import assert_same, sorted_rows


@pytest.fixture()
def no_auto_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def _sides(spark):
    hot_rows = [("H", i % 7) for i in range(3000)] + [("H", 99)] * 2000
    cold_rows = [(f"K{i % 40}", i) for i in range(800)] + [(None, 1), ("Z", 5)]
    left = spark.createDataFrame(hot_rows + cold_rows, "k string, v int")
    right = spark.createDataFrame([("H", "hot")] + [(f"K{i}", f"c{i}") for i in range(30)],
                                  "k string, label string")
    return left, right


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_join_equals_plain_join(spark, no_auto_broadcast, how):
    left, right = _sides(spark)
    hot = joins.hot_keys(joins.key_counts(left.where(F.col("k").isNotNull()), ["k"]), ["k"], 500)
    assert [(r.k, r._buckets) for r in hot.collect()] == [("H", 10)]
    salted = joins.join_unique(left, right, "k", how, hot=hot, max_broadcast_rows=0)
    plain = left.join(right, "k", how)
    assert sorted_rows(salted.collect()) == sorted_rows(plain.collect())


def test_hot_key_is_split_over_tasks(spark, no_auto_broadcast):
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        _check_split(spark)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)


def _check_split(spark):
    left, right = _sides(spark)
    hot = joins.hot_keys(joins.key_counts(left, ["k"]), ["k"], 500)
    out = joins.join_unique(left, right, "k", "left", hot=hot, max_broadcast_rows=0)
    parts = out.where(F.col("k") == "H").select(F.spark_partition_id().alias("p")).distinct()
    assert parts.count() > 1


def test_fact_through_the_salted_path_matches_sql(spark, odd_dir, no_auto_broadcast,
                                                  monkeypatch):
    monkeypatch.setattr(joins, "UNIQUE_BROADCAST_MAX_ROWS", 0)
    m = ClaimsModels.from_dir(spark, odd_dir)
    m.rows_per_task = 300
    assert m.hot_patients.count() >= 1
    assert "_salt" in m.fact._jdf.queryExecution().optimizedPlan().toString()
    assert_same(m.fact, odd_dir, FACT_SQL)
