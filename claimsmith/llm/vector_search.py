"""Exact top-k search by inner product with MaxScore pruning.

A vector's components are terms with whole-number weights. For each query the terms are
ordered by the most they can add to any score of a shard. The last ones, which together can't
lift a candidate far, are non-essential: the essential terms are summed for all candidates, and
the others are looked up only for candidates that can still enter the query's best k. Shards
keep their own best k, which are merged in the end.

Queries are dealt into groups and rows into shards; each task searches one shard for one group.
Both are bounded in values, so a task's memory doesn't grow with the table, and a vector travels
once per group or shard that it meets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vector components that a task holds of its queries, and as many of its shard.
CELL_VALUES = 1 << 20
#: Shards aren't cut smaller than this.
SHARD_ROWS = 2048
QUERY_ROWS = 1024
STEP_ROWS = 2048
MOST_TASKS = 4096
#: Candidates whose non-essential terms are looked up at a time.
PROBE_ROWS = 1 << 15
#: Non-essential terms can add at most this share of the score to beat.
SPARED = 0.25


def best_of_shard(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, id, score) of each query's k best in one shard, ties to the smaller id."""
    width = min(queries.shape[1], vectors.shape[1])  # a missing component adds nothing
    queries, vectors = queries[:, :width], vectors[:, :width]
    most = float(np.abs(queries.astype(float)).max(initial=0)) * float(np.abs(vectors.astype(float)).max(initial=0)) * max(width, 1)
    # Sums of whole numbers are exact in the narrowest type that holds the largest.
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    bounds = np.maximum(np.maximum(queries * vectors.max(axis=0), queries * vectors.min(axis=0)), 0)
    order = np.argsort(bounds, axis=1)
    rising = np.cumsum(np.take_along_axis(bounds, order, axis=1), axis=1)
    least = np.full(len(queries), -np.inf)
    found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, kind))
    for low in range(0, len(vectors), STEP_ROWS):
        step, step_ids = vectors[low : low + STEP_ROWS], ids[low : low + STEP_ROWS]
        spared = np.zeros(queries.shape, dtype=bool)
        np.put_along_axis(spared, order, rising <= np.where(least > 0, least * SPARED, -1)[:, None], axis=1)
        scores = np.where(spared, 0, queries) @ step.T
        more = np.where(spared, bounds, 0).sum(axis=1)
        other = query_ids[:, None] != step_ids
        if low == 0 and len(step) >= k:  # nothing is spared yet, so these scores are whole
            worst = -np.inf if kind != np.int64 else np.iinfo(np.int64).min
            least = np.partition(np.where(other, scores, worst), -k, axis=1)[:, -k].astype(float)
        at, to = np.nonzero((scores + more[:, None] >= least[:, None]) & other)
        total = scores[at, to]
        probe = np.flatnonzero(spared.any(axis=1)[at])
        for first in range(0, len(probe), PROBE_ROWS):
            some = probe[first : first + PROBE_ROWS]
            total[some] += np.einsum("ij,ij->i", np.where(spared[at[some]], queries[at[some]], 0), step[to[some]])
        keep = total >= least[at]
        at, to, total = (np.concatenate([a, b]) for a, b in zip(found, (at[keep], step_ids[to[keep]], total[keep]), strict=True))
        sort = np.lexsort((to, -total, at))
        at, to, total = at[sort], to[sort], total[sort]
        rank = np.arange(len(at)) - np.searchsorted(at, at)
        found = at[rank < k], to[rank < k], total[rank < k]
        least[at[rank == k - 1]] = total[rank == k - 1]
    return found


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    widths = vectors.value_lengths().to_numpy()
    rows = np.zeros((len(widths), widths.max(initial=0)), np.int64)
    rows[np.arange(rows.shape[1]) < widths[:, None]] = vectors.flatten().to_numpy()
    return rows


def _searched(k: int):
    """Search each cell, whose rows (cell, candidate, id, v) follow one another."""

    def search(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = pa.Table.from_batches(parts).combine_chunks()
        candidate = cell["candidate"].to_numpy()
        asked, shard = (cell.filter(pa.array(rows)).combine_chunks() for rows in (~candidate, candidate))
        if not asked.num_rows or not shard.num_rows:
            return
        ids, vectors = shard["id"].to_numpy(), _matrix(shard["v"].combine_chunks())
        query_ids, queries = asked["id"].to_numpy(), _matrix(asked["v"].combine_chunks())
        for low in range(0, len(queries), QUERY_ROWS):
            some = query_ids[low : low + QUERY_ROWS]
            at, to, score = best_of_shard(some, queries[low : low + QUERY_ROWS], ids, vectors, k)
            yield pa.RecordBatch.from_arrays([pa.array(some[at]), pa.array(to), pa.array(score.astype(np.int64))], names=["query_id", "id", "score"])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, current = [], None
        for batch in batches:
            cells = batch.column("cell").to_numpy()
            starts = [0, *(np.flatnonzero(np.diff(cells)) + 1), len(cells)]
            for low, high in zip(starts, starts[1:]):
                if low < high and cells[low] != current:
                    if parts:
                        yield from search(parts)
                    parts, current = [], cells[low]
                parts.append(batch.slice(low, high - low))
        if parts:
            yield from search(parts)

    return searched


def _cells(rows: int, queries: int, width: int) -> tuple[int, int]:
    """How many groups the queries and how many shards the rows are dealt into."""
    most = max(CELL_VALUES // max(width, 1), 1)
    groups = max(-(-queries // most), 1)
    # As many shards as let queries and rows travel alike, within the bounds.
    even = min(-(-rows * groups // max(queries, 1)), -(-rows // SHARD_ROWS))
    return groups, max(-(-rows // most), even, 1)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding", scale: float = 64) -> DataFrame:
    """Each query row's k highest inner products with all other rows.

    Components become floor(scale * x). Returns query_id, rank from 1, the other row's key and
    score; ties go to the smaller key, fewer rows than k give all. A vector that is null, empty
    or holds a null, NaN or infinite component takes no part; the components a shorter vector
    lacks add nothing. Other columns are not read.
    """
    usable = F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    rows = vectors.select(F.col(key).cast("long").alias("id"), whole.alias("v"), is_query.alias("asks"), usable.alias("ok")).where(F.col("ok") & (F.size("v") > 0))
    size = rows.agg(F.count("id"), F.count_if("asks"), F.max(F.size("v"))).first()
    groups, shards = _cells(size[0], size[1], size[2] or 0)

    def dealt(column: str, parts: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(column)), F.lit(parts))

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))

    asked = rows.where("asks").select(dealt("group", groups).alias("group"), every(shards).alias("shard"), F.lit(False).alias("candidate"), "id", "v")
    met = asked.unionByName(rows.select(every(groups).alias("group"), dealt("shard", shards).alias("shard"), F.lit(True).alias("candidate"), "id", "v"))
    met = met.select((F.col("group") * shards + F.col("shard")).alias("cell"), "candidate", "id", "v")
    tasks = min(groups * shards, MOST_TASKS)
    best = (met.repartitionById(tasks, (F.col("cell") % tasks).cast("int")).sortWithinPartitions("cell")
            .mapInArrow(_searched(k), "query_id long, id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key), "score")
