"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimsmith.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    The written table cuts the lineage: an executor lost later costs no recomputation
    of what came before, and several readers share one computation. A join of stored
    tables also shuffles both sides itself, so adaptive execution can split a hot key.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
