"""Delivered archives come out as staged claims and as fact rows. All claims here are made up."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from types import SimpleNamespace

import pytest

from claimsmith import queries as q
from claimsmith.plans.warehouse import Warehouse
from claimsmith.schemas import CARRIER_RAW, INPATIENT_RAW
from claimsmith.sources.tables import RawTables

LANDED = dt.datetime(2011, 3, 1, tzinfo=dt.timezone.utc)


def _extract(columns: list[str], rows: list[dict[str, str]]) -> bytearray:
    lines = [",".join(columns).upper()] + [",".join(r.get(c, "") for c in columns) for r in rows]
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("claims.csv", "\r\n".join(lines) + "\r\n")
    return bytearray(buf.getvalue())


@pytest.fixture()
def tables(spark, odd_dir):
    stay = {"desynpuf_id": "P1", "clm_id": "1", "segment": "1", "clm_from_dt": "20090105", "clm_pmt_amt": "40.00",
            "nch_bene_ip_ddctbl_amt": "5", "clm_utlztn_day_cnt": "03"}
    visit = {"desynpuf_id": "P2", "clm_id": "9", "clm_from_dt": "20090203", "line_nch_pmt_amt_1": "7.50"}
    files = spark.createDataFrame([
        (1, "inpatient", "a b+c", _extract(INPATIENT_RAW, [stay, stay, {**stay, "clm_pmt_amt": "N/A"}]), LANDED),
        (2, "inpatient", "p2", _extract(INPATIENT_RAW[::-1], [{**stay, "clm_id": "2"}]), LANDED),
        (3, "carrier", "p1", _extract(CARRIER_RAW, [visit, {**visit, "clm_id": ""}]), LANDED),
        (4, "carrier", "p1", _extract(CARRIER_RAW, [visit]), LANDED + dt.timedelta(days=1)),
        (5, "carrier", "p2", _extract(CARRIER_RAW, []), LANDED),
        (6, "inpatient", "done", _extract(INPATIENT_RAW, [stay]), LANDED),
    ], "file_id long, dataset string, period string, content binary, modified_at timestamp")
    landed = spark.createDataFrame(
        [("bronze/inpatient/inpatient_done.csv", 6, "inpatient", "done", True, LANDED)],
        "object_path string, file_id long, dataset string, period string, success_marker boolean, landed_at timestamp")
    raw = RawTables(spark, odd_dir)
    return SimpleNamespace(spark=spark, landing_files=files, landed_objects=landed, icd9_codes=raw.icd9_codes,
                           beneficiary_summary=raw.beneficiary_summary, inpatient_claims=raw.inpatient_claims,
                           carrier_claims=raw.carrier_claims)


def test_gold_tables_are_listed_by_name(spark, odd_dir):
    rows = q.publish_gold_tables(spark, odd_dir).collect()
    assert {r.table_name: sum(x.table_name == r.table_name for x in rows) for r in rows} == {
        "fct_medical_claims": 17, "dim_providers": 2, "dim_date": 7}
    assert {r.row_count for r in rows if r.table_name == "dim_date"} == {1095}
    assert spark.table("gold.fct_medical_claims").count() == next(r.row_count for r in rows if r.table_name == "fct_medical_claims")
