"""Left outer joins of claims with patients and with the diagnosis lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup is broadcast only when its row count is at most this; beyond it the
# join falls back to a shuffle join so executors never receive an unbounded copy.
LOOKUP_BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = LOOKUP_BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark a table for broadcast when its counted rows are within the bound.

    The count runs first (on a small or already materialised table it is cheap), so
    a broadcast is only ever planned for a table of proven size; a larger one is
    returned unmarked and Spark joins it by shuffle.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def join_lookup(left: DataFrame, lookup: DataFrame, left_key: str, lookup_key: str,
                how: str = "left", max_broadcast_rows: int = LOOKUP_BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a small lookup by exact, case-sensitive key; a repeated code multiplies rows.

    The lookup's size is counted first: it is broadcast only below the bound, so the
    claims side never moves; otherwise Spark picks a shuffle join.
    """
    right = broadcast_if_small(lookup, max_broadcast_rows)
    cond = left[left_key] == right[lookup_key]
    return left.join(right, cond, how).drop(right[lookup_key])


# The patient side is broadcast only up to this many rows (about 60 MB of keys and
# demographics); beyond it patients are joined by shuffle.
UNIQUE_BROADCAST_MAX_ROWS = 1_000_000
# A key with more rows than this on the large side is hot: its rows are spread over
# ceil(rows / ROWS_PER_TASK) salt buckets so no join task holds more than about this.
ROWS_PER_TASK = 2_000_000


def key_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per key (partial counts in every task, merged after the shuffle)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))


def hot_keys(counts: DataFrame, keys: list[str], rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Keys holding more than ``rows_per_task`` rows, with their number of salt buckets.

    At most total_rows / rows_per_task keys can qualify, so the result is small.
    """
    return (counts.where(F.col("_rows") > F.lit(rows_per_task))
            .select(*keys, F.ceil(F.col("_rows") / F.lit(rows_per_task)).cast("int")
                    .alias("_buckets")))


def salted_join(left: DataFrame, right: DataFrame, on: list[str], how: str, hot: DataFrame,
                hot_on: list[str] | None = None) -> DataFrame:
    """Equi-join that spreads the rows of hot keys over several tasks.

    ``hot`` lists hot keys (columns ``hot_on``, a subset of ``on``) with a bucket
    count. Each left row of a hot key gets a salt in [0, buckets) from its position,
    so even identical copies spread out; the right rows of hot keys are repeated
    once per bucket, all other rows use salt 0. Every left row still meets exactly
    the right rows of its key, so the result equals the plain join.
    """
    hot_on = hot_on or on
    flags = F.broadcast(hot)
    lft = left.join(flags, hot_on, "left")
    # A stream has no row positions, so there a hash of the row deals it out.
    position = F.xxhash64(*left.columns) if left.isStreaming else F.monotonically_increasing_id()
    salt = F.when(F.col("_buckets").isNotNull(), F.pmod(position, F.col("_buckets"))).otherwise(F.lit(0))
    lft = lft.withColumn("_salt", salt.cast("int")).drop("_buckets")
    rgt = right.join(flags, hot_on, "left")
    spread = F.when(F.col("_buckets").isNotNull(),
                    F.sequence(F.lit(0), F.col("_buckets") - 1)).otherwise(F.array(F.lit(0)))
    rgt = rgt.withColumn("_salt", F.explode(spread)).drop("_buckets")
    return lft.join(rgt, on + ["_salt"], how).drop("_salt")


def join_unique(left: DataFrame, right: DataFrame, key: str | list[str], how: str = "left",
                hot: DataFrame | None = None, hot_on: list[str] | None = None,
                max_broadcast_rows: int | None = None,
                right_rows_at_most: int | None = None) -> DataFrame:
    """Join a table with one row per key (patients), keeping every left row.

    The right side grows with the data, so its rows are counted first (or bounded by
    ``right_rows_at_most``, such as the raw row count it was reduced from): within the
    bound it is broadcast and the claims never move. Beyond it the join shuffles;
    with ``hot`` (from :func:`hot_keys`) the rows of hot keys are salted so one
    patient holding a large share of all claims is split over many tasks.
    """
    on = [key] if isinstance(key, str) else list(key)
    bound = UNIQUE_BROADCAST_MAX_ROWS if max_broadcast_rows is None else max_broadcast_rows
    rows = right_rows_at_most if right_rows_at_most is not None else right.count()
    if rows <= bound:
        return left.join(F.broadcast(right), on, how)
    if hot is None:
        return left.join(right, on, how)
    return salted_join(left, right, on, how, hot, hot_on)


def longest_listed_prefix(codes: DataFrame, listed: DataFrame, least: int = 3) -> DataFrame:
    """For each code the longest listed one that it starts with: code, matched_code.

    ``codes`` and ``listed`` have one column ``code``. A listed code matches itself whatever its
    length; a shorter one needs ``least`` characters. Each distinct code is joined by equality on
    its own prefixes, so codes are never compared pairwise. Codes without a match are left out.
    """
    distinct = codes.where(F.col("code").isNotNull()).distinct()
    shorter = F.transform(F.sequence(F.lit(least), F.greatest(F.length("code") - 1, F.lit(least))),
                          lambda size: F.substring(F.col("code"), F.lit(1), size))
    starts = F.when(F.length("code") > least, F.array_append(shorter, F.col("code"))).otherwise(F.array("code"))
    found = distinct.select("code", F.explode(starts).alias("matched_code")).join(
        listed.select(F.col("code").alias("matched_code")).distinct(), "matched_code")
    return found.groupBy("code").agg(F.max_by("matched_code", F.length("matched_code")).alias("matched_code"))
