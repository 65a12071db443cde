"""Random training shards by a two-pass external shuffle.

The first pass scatters the records by a seeded hash into buckets that fit into memory. The
second shuffles each bucket (Spark's ``shuffle`` is a Fisher-Yates shuffle) and deals the
records out: the order over all buckets is a random one, and neighbours in it go to
different shards. Shards differ by one record at most, at any size.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsmith.operators.joins import broadcast_if_small

BUCKET_BYTES = 16 << 20
LEAST_BUCKETS = 64


def shuffled_shards(records: DataFrame, shards: int, seed: int = 1, text: str = "text") -> DataFrame:
    """All columns of the records plus their shard (from 0) and slot in it (gapless from 0).

    The result depends on the records and the seed alone, not on how many tasks deal them out.
    ``text`` is the column that makes up most of a record's size. Nulls hash like values, and
    repeated records share a bucket; a table without rows gives none. Columns that are named
    ``shard`` or ``slot`` already are replaced.
    """
    columns = [c for c in records.columns if c.lower() not in ("shard", "slot")]
    size = records.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 64).alias("bytes")).first()["bytes"] or 0
    buckets = max(ceil(size / BUCKET_BYTES), LEAST_BUCKETS)
    mark = F.xxhash64(F.lit(seed), *columns)
    packed = records.select(mark.alias("mark"), F.struct(*columns).alias("record")).withColumn("bucket", F.pmod("mark", F.lit(buckets)))
    counts = records.select(F.pmod(mark, F.lit(buckets)).alias("bucket")).groupBy("bucket").count()
    before = counts.select("bucket", (F.sum("count").over(Window.orderBy("bucket")) - F.col("count")).alias("before"))
    # Sorted first: what Fisher-Yates starts from must not depend on the order of arrival.
    # A fixed number of partitions: the seed of each shuffle comes from its partition's number.
    order = packed.repartition(buckets, "bucket").groupBy("bucket").agg(F.array_sort(F.collect_list(F.struct("mark", "record"))).alias("records"))
    mixed = order.sortWithinPartitions("bucket").select("bucket", F.shuffle("records", seed).alias("records"))
    dealt = mixed.select("bucket", F.posexplode("records").alias("place", "one")).join(broadcast_if_small(before), "bucket")
    position = F.col("before") + F.col("place")
    return dealt.select("one.record.*", F.pmod(position, F.lit(shards)).cast("int").alias("shard"), F.floor(position / shards).alias("slot"))


def write_shards(records: DataFrame, shards: int, path: str, seed: int = 1) -> None:
    """Write the shards as folders ``shard=N`` of Parquet files."""
    shuffled_shards(records, shards, seed).write.partitionBy("shard").parquet(path)
