"""Result comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import math

import duckdb

RAW_TABLES = ["beneficiary_summary", "inpatient_claims", "carrier_claims", "icd9_codes",
              "landing_files", "landed_objects"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def sorted_rows(rows) -> list[tuple]:
    out = [tuple(norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()


def assert_same(df, folder: str, sql: str) -> None:
    cols, want = duckdb_rows(folder, sql)
    assert df.columns == cols
    got = sorted_rows(df.collect())
    want = sorted_rows(want)
    assert len(got) == len(want)
    assert got == want


def data_files(path: str) -> set[str]:
    """The data files of a month-partitioned table on a local disk."""
    return set(glob.glob(f"{path}/*=*/*.parquet"))
