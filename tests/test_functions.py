"""Column functions checked against plain Python on generated and odd inputs."""

from __future__ import annotations

import datetime as dt
import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from claimsmith.functions import (
    age_at_claim, amount_or_zero, calendar_attributes, decode_sex, is_valid_amount,
    is_valid_date, is_valid_integer, parse_compact_date, surrogate_key,
)
from claimsmith.operators.relational import date_spine
from claimsmith.plans import audits

ODD_DATES = ["20090229", "20080229", "2009-03-14", "0", "20101301", "201006", "20081131",
             "20101231", "19431231", "00000000", " 20080101", "2008010a", None]
ODD_AMOUNTS = ["4000.00", "-10000.00", "NaN", "N/A", "12O.00", "1,250.00", "$40.00", "--", "7",
               "-0.5", ".5", "5.", "nan", "1e3", None]


def _py_date(s):
    if s is None or not re.fullmatch(r"[0-9]{8}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y%m%d").date()
    except ValueError:
        return None


def _py_amount_ok(s):
    return s is None or s == "NaN" or re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", s) is not None


def _eval(spark, values, *exprs):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return df.select("s", *exprs).collect()


def test_dates_match_python_on_odd_values(spark):
    for r in _eval(spark, ODD_DATES, is_valid_date("s").alias("ok"),
                   parse_compact_date("s").alias("d")):
        want = _py_date(r.s)
        assert r.d == want
        assert r.ok == (r.s is None or want is not None)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="0123456789", min_size=8, max_size=8), min_size=1,
                max_size=40))
def test_dates_match_python_on_generated_digits(spark, values):
    for r in _eval(spark, values, parse_compact_date("s").alias("d")):
        assert r.d == _py_date(r.s)


def test_amounts_and_integers(spark):
    rows = _eval(spark, ODD_AMOUNTS, is_valid_amount("s").alias("ok"),
                 is_valid_integer("s").alias("iok"))
    for r in rows:
        assert r.ok == _py_amount_ok(r.s)
        assert r.iok == (r.s is None or re.fullmatch(r"[0-9]+", r.s) is not None)
    got = {r.s: r.v for r in _eval(spark, ["4000.00", None, "-5"], amount_or_zero("s").alias("v"))}
    assert got == {"4000.00": 4000.0, None: 0.0, "-5": -5.0}


def test_sex_codes(spark):
    got = {r.s: r.g for r in _eval(spark, ["1", "2", "0", "9", "01", None],
                                   decode_sex("s").alias("g"))}
    assert got == {"1": "Male", "2": "Female", "0": "Unknown", "9": "Unknown", "01": "Male",
                   None: "Unknown"}


def test_surrogate_key_matches_md5(spark):
    df = spark.createDataFrame([("100", "Inpatient", "1"), ("7", "Carrier", None)],
                               "a string, b string, c string")
    for r in df.select("a", "b", "c", surrogate_key("a", "b", "c").alias("k")).collect():
        text = "-".join(x if x is not None else "_dbt_utils_surrogate_key_null_"
                        for x in (r.a, r.b, r.c))
        assert r.k == hashlib.md5(text.encode()).hexdigest()


def test_age_counts_year_boundaries(spark):
    df = spark.createDataFrame([(dt.date(2008, 1, 1), dt.date(1943, 12, 31)),
                                (dt.date(2009, 6, 14), dt.date(1950, 6, 15)),
                                (dt.date(2009, 6, 14), None)], "c date, b date")
    assert [r.a for r in df.select(age_at_claim("c", "b").alias("a")).collect()] == [65, 59, None]


def test_calendar_matches_python(spark):
    days = date_spine(spark, "2008-01-01", "2011-01-01", "d")
    rows = days.select("d", *calendar_attributes("d")).collect()
    assert len(rows) == 1096
    for r in rows:
        sunday_first = (r.d.isoweekday() % 7) + 1
        assert (r.year, r.month, r.quarter) == (r.d.year, r.d.month, (r.d.month - 1) // 3 + 1)
        assert r.month_name == r.d.strftime("%B")
        assert r.day_of_week == sunday_first
        assert r.day_type == ("Weekend" if sunday_first in (1, 7) else "Weekday")


def test_spine_is_half_open_and_empty_when_reversed(spark):
    assert date_spine(spark, "2008-01-01", "2008-01-01").count() == 0
    assert date_spine(spark, "2008-01-02", "2008-01-01").count() == 0
    days = [r.date_day for r in date_spine(spark, "2008-02-27", "2008-03-02").collect()]
    assert days == [dt.date(2008, 2, 27), dt.date(2008, 2, 28), dt.date(2008, 2, 29),
                    dt.date(2008, 3, 1)]


def test_profile_counts_nulls_and_exact_distinct_values(spark):
    from claimsmith.plans.audits import profile_raw_columns
    # Made-up codes: case and a trailing blank make different values.
    rows = [("a", "X"), ("A", None), ("a ", "X"), ("a", None), (None, None)]
    df = spark.createDataFrame(rows, "c1 string, c2 string")
    got = {(r.table_name, r.column_name): (r.row_count, r.null_count, r.distinct_count)
           for r in profile_raw_columns({"t": df}).collect()}
    want = {}
    for i, name in enumerate(["c1", "c2"]):
        vals = [r[i] for r in rows]
        want[("t", name)] = (len(vals), sum(v is None for v in vals),
                             len({v for v in vals if v is not None}))
    assert got == want


def test_state_changes_compare_a_patients_snapshots_without_joins(spark):
    rows = [("a", "2008", "1"), ("a", "2010", "2"), ("a", "2010", "1"), ("a", "2010", "2"), ("b", "2008", "1"), ("b", "2009", None), ("b", "2010", "3"), ("c", "2009", "4")]
    changes = audits.beneficiary_state_changes(spark.createDataFrame(rows, "patient_id string, snapshot_year string, state_code string"))
    assert sorted(map(tuple, changes.collect())) == [("a", "2008", "2010", "1", "2"), ("b", "2008", "2010", "1", "3")]
    assert "Join" not in changes._jdf.queryExecution().optimizedPlan().toString()
