"""Maintained tables lose and repeat no rows when data arrives in awkward order."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimsmith.functions import is_valid_amount, is_valid_date, is_valid_integer
from claimsmith.plans import analytics
from claimsmith.sources.sinks import  write_month_partitioned
from test_fixture_cases import build_models


def test_text_ending_in_a_line_break_is_no_number(spark):
    row = spark.range(1).select(is_valid_integer(F.lit("12\n")), is_valid_amount(F.lit("1.5\n")), is_valid_date(F.lit("20090102\n")), is_valid_integer(F.lit("12")))
    assert tuple(row.first()) == (False, False, False, True)


def test_line_coverage_without_any_payment(spark):
    lines = spark.createDataFrame([(1, "c", "A", 0.0)], "line_number int, claim_id string, snapshot_batch string, payment_amt double")
    assert analytics.carrier_line_coverage(lines).first().payment_share is None


def test_top_patients_keep_their_state(spark):
    top = analytics.top_patients_by_spend(build_models(spark).fact, k=2).collect()
    assert [r["rank"] for r in top] == [1, 2] and top[0].total_gross >= top[1].total_gross
