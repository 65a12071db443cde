"""Separated files, lookup releases, broader codes, typed tables, versions and payment bounds.

All file contents here are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import random
import zipfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from claimsmith.operators.joins import longest_listed_prefix
from claimsmith.plans import shifts, versions
from claimsmith.plans.expected_sql import FACT_SQL
from claimsmith.plans.models import ClaimsModels
from claimsmith.schemas import FACT_COLUMNS, FACT_SCHEMA
from claimsmith.sources.separated import read_separated
from helpers import assert_same

COLUMNS = ["icd9_code", "description", "coding_note"]


@pytest.fixture(scope="module")
def small() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


def delivered(rng: random.Random) -> bytes:
    """A file with quoted separators, line breaks and quotes, and columns in any order."""
    end = rng.choice(["\n", "\r\n"])
    header = rng.sample(COLUMNS, 3)
    out = io.StringIO(newline="")
    writer = csv.writer(out, delimiter=";", lineterminator=end, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
    writer.writerow(header)
    pieces = ["", "01", "é", " x ", ";", '"', "\n", "\r\n", "汉", "001;fake;row\n"]
    for _ in range(rng.randrange(12)):
        writer.writerow(["".join(rng.choice(pieces) for _ in range(rng.randrange(4))) for _ in header])
    text = out.getvalue()
    return (text[: -len(end)] if rng.random() < 0.5 and not text.endswith(f'"{end}"{end}') else text).encode()


@pytest.mark.parametrize("block_bytes", [3, 17, 1 << 20])
def test_records_do_not_depend_on_where_a_file_is_cut(spark, block_bytes):
    rng = random.Random(3)
    files = [(at, delivered(rng)) for at in range(25)]
    want = []
    for file_id, content in files:
        header, *rows = csv.reader(io.StringIO(content.decode(), newline=""), delimiter=";")
        want += [(file_id, at, *(dict(zip(header, row))[c] or None for c in COLUMNS)) for at, row in enumerate(rows, 1)]
    got = read_separated(spark.createDataFrame(files, "file_id long, content binary"), COLUMNS, block_bytes=block_bytes)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == want


def test_a_record_with_another_field_count_fails(spark):
    files = spark.createDataFrame([(1, b"icd9_code;description\n1;a\n2;b;c\n")], "file_id long, content binary")
    with pytest.raises(PySparkException, match="field count differs"):
        read_separated(files, COLUMNS).collect()


def test_longest_listed_prefix_equals_brute_force(spark):
    rng = random.Random(9)
    codes, listed = ({"".join(rng.choice("01V") for _ in range(rng.randrange(7))) for _ in range(150)} for _ in range(2))
    want = {c: max((x for x in listed if x == c or (len(x) >= 3 and c.startswith(x))), key=len, default=None) for c in codes}
    tables = [spark.createDataFrame([(c,) for c in [*sorted(part), *sorted(part)[:9], None]], "code string") for part in (codes, listed)]
    got = longest_listed_prefix(*tables).collect()
    assert {r.code: r.matched_code for r in got} == {c: x for c, x in want.items() if x is not None} and len(got) == len({r.code for r in got})


def archive(text: str) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("extract.csv", text)
    return out.getvalue()


def test_a_stop_before_the_switch_leaves_the_old_version(spark, small, scratch, monkeypatch):
    fact = ClaimsModels.from_dir(spark, small).fact
    name = "gold.versions_test"
    versions.publish_fact_version(spark, name, scratch, 1, fact.limit(10))
    with monkeypatch.context() as m:
        m.setattr(versions, "point_table", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            versions.publish_fact_version(spark, name, scratch, 2, fact)
    assert spark.table(name).count() == 10
    versions.publish_fact_version(spark, name, scratch, 3, fact)
    assert_same(spark.table(name).select(*FACT_COLUMNS), small, FACT_SQL)
    versions.publish_fact_version(spark, name, scratch, 4, fact.where("false"))
    assert spark.table(name).select(*FACT_COLUMNS).count() == 0


def test_a_planted_shift_is_flagged_and_nothing_else(spark, scratch):
    rng = random.Random(6)
    rows = [("Carrier", dt.date(2008 + m // 12, 1 + m % 12, 1), rng.gauss(500 if m == 20 else 100, 10)) for m in range(24) for _ in range(400)]
    rows.append(("Carrier", dt.date(2008, 1, 1), float("nan")))
    payments = spark.createDataFrame(rows, "claim_category string, start_month date, program_payment_amt double")
    old, new = (payments.where(when) for when in ("start_month < '2009-06-01'", "start_month >= '2009-06-01'"))
    first = shifts.judge_months(old, f"{scratch}/sketches").collect()
    got = {r.start_month: r for r in [*first, *shifts.judge_months(new, f"{scratch}/sketches").collect()]}
    assert [m for m, r in sorted(got.items()) if r.shifted] == [dt.date(2009, 9, 1)] and len(got) == 24
    for month, row in got.items():
        before = [p for _, m, p in rows if m < month and p == p]
        now = [p for _, m, p in rows if m == month and p == p]
        assert row.claim_rows == len(now) and (row.lower_bound is None) == (not before)
        if before:
            assert 0.04 <= sum(p <= row.lower_bound for p in before) / len(before) and sum(p < row.lower_bound for p in before) / len(before) <= 0.06
            assert 0.94 <= sum(p <= row.upper_bound for p in before) / len(before) and sum(p < row.upper_bound for p in before) / len(before) <= 0.96
            assert row.outside_rows == sum(p < row.lower_bound or p > row.upper_bound for p in now)
    again = shifts.judge_months(new, f"{scratch}/sketches").collect()
    assert {(r.start_month, r.claim_rows, r.shifted) for r in again} == {(m, r.claim_rows, r.shifted) for m, r in got.items() if m >= dt.date(2009, 6, 1)}


def test_versions_are_copied_without_moving_rows_between_tasks(spark, scratch, monkeypatch):
    moved = []
    write = versions.write_month_partitioned
    monkeypatch.setattr(versions, "write_month_partitioned", lambda *a, **k: (moved.append(not k.get("grouped")), write(*a, **k)))
    fact = spark.range(4).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA if f.name != "claims_start_date"],
                                 F.lit("2008-03-04").cast("date").alias("claims_start_date"), F.timestamp_seconds(F.col("id") * 86400).alias("landed_at"))
    load = dt.datetime(1970, 1, 3, tzinfo=dt.timezone.utc)
    got = versions.publish_fact_versions(fact, [load], f"{scratch}/arrived", f"{scratch}/fact", "gold.copied_versions").collect()
    assert sorted((r.version, r.fact_rows) for r in got) == [(1, 2), (2, 4)]
    assert moved == [True, False, False]
