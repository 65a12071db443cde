"""Relational building blocks: key filters, windows, unions, latest row per key, spines."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def require_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows where any of the required id columns is NULL."""
    cond = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return df.where(cond)


def filter_date_window(df: DataFrame, column: str, low: str | dt.date = "2008-01-01",
                       high: str | dt.date = "2010-12-31") -> DataFrame:
    """Keep rows whose date lies in [low, high], both inclusive; NULL dates drop."""
    return df.where(F.col(column).between(F.lit(low).cast("date"), F.lit(high).cast("date")))


def tag_source(df: DataFrame, name: str, value) -> DataFrame:
    """Add a constant column (snapshot year, file part, claim category...)."""
    return df.withColumn(name, F.lit(value))


def union_parts(parts: list[DataFrame]) -> DataFrame:
    """Stack same-shaped tables by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), parts)


def conform(df: DataFrame, columns: list[str], defaults: dict | None = None) -> DataFrame:
    """Project to a shared column list, filling listed defaults as typed literals."""
    defaults = defaults or {}
    out = []
    for c in columns:
        if c in defaults:
            value = defaults[c]
            out.append((value if isinstance(value, Column) else F.lit(value)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One whole row per key: the greatest by ``order``, ties broken by the other columns.

    Runs as a hash aggregate of ``max(struct(order..., rest...))`` rather than a
    sorted window, so a key holding a huge share of rows is reduced map-side
    before the shuffle and no task ever holds a whole group.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    picked = df.groupBy(*keys).agg(F.max(packed).alias("_row"))
    return picked.select(*[F.col(k) for k in keys],
                         *[F.col("_row." + c).alias(c) for c in order + rest]).select(*df.columns)


def distinct_values(columns: list[tuple[DataFrame, str]], name: str) -> DataFrame:
    """Distinct non-NULL values drawn from several (table, column) pairs.

    Each table is scanned once: its listed columns are exploded into one column,
    then a single distinct (a partial + final hash aggregate) runs over the union.
    """
    by_table: dict[int, tuple[DataFrame, list[str]]] = {}
    for df, col in columns:
        by_table.setdefault(id(df), (df, []))[1].append(col)
    parts = []
    for df, cols in by_table.values():
        if len(cols) == 1:
            parts.append(df.select(F.col(cols[0]).alias(name)))
        else:
            parts.append(df.select(F.explode(F.array(*[F.col(c) for c in cols])).alias(name)))
    return union_parts(parts).where(F.col(name).isNotNull()).distinct()


def date_spine(spark: SparkSession, start: str | dt.date = "2008-01-01",
               end: str | dt.date = "2010-12-31", name: str = "date_day") -> DataFrame:
    """One row per day from start up to, not including, end (empty when end <= start)."""
    s = dt.date.fromisoformat(str(start))
    e = dt.date.fromisoformat(str(end))
    days = max((e - s).days, 0)
    return spark.range(days).select(
        F.date_add(F.lit(s.isoformat()).cast("date"), F.col("id").cast("int")).alias(name))


def with_total(df: DataFrame, column: str, total_name: str) -> DataFrame:
    """Attach the column's grand total to every row of a small, already-aggregated table."""
    from pyspark.sql import Window
    return df.withColumn(total_name, F.sum(column).over(Window.partitionBy()))
