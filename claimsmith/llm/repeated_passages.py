"""Removal of passages that an earlier document already has, by level-wise doubling.

A window is ``WINDOW`` consecutive words of one document. A word goes when a window that covers
it also starts in a document with a smaller key. Windows are judged on the input.

Comparing all windows would move many times the input, so lengths double. At the first level a
document is represented by chosen short windows only: of all short windows inside a full window
the one with the least hash. Equal full windows choose the same one, so none is missed. Only
where a short window repeats in another document is it extended to twice its length, and so on
up to the full length; where no candidate survives, the work ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.llm.storage import stored
from claimsmith.llm.words import Words, slices, split_words, window_hashes
from claimsmith.operators.joins import broadcast_if_small

WINDOW = 50
#: Doubling starts from the first length of this many words or fewer.
SHORTEST = 25


def window_starts(words: Words, length: int) -> np.ndarray:
    """The words at which a window of one document begins."""
    ends = np.repeat(words.first[1:], np.diff(words.first))
    return np.flatnonzero(np.arange(len(ends)) + length <= ends)


def least_of_next(values: np.ndarray, count: int) -> np.ndarray:
    """The least of each ``count`` consecutive values, by doubling."""
    size, least = 1, values
    while size < count:
        step = min(size, count - size)
        least = np.minimum(least[: len(least) - step], least[step:])
        size += step
    return least


def _chosen(length: int, window: int):
    """(id, text) to runs of window starts that choose the same short window."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            starts = window_starts(words, window)
            if not len(starts):
                continue
            least = least_of_next(window_hashes(words.hashes, length), window - length + 1)[starts]
            row = words.rows()[starts]
            new = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (row[1:] != row[:-1])]))
            last = np.append(new[1:], len(starts)) - 1
            yield pa.RecordBatch.from_arrays([
                pa.array(least[new].view(np.int64)), batch.column("id").take(pa.array(row[new])),
                *(pa.array((starts[at] - words.first[row[new]]).astype(np.int32)) for at in (new, last))], names=["key", "id", "low", "high"])

    return runs


def _extended(length: int):
    """(id, text, runs) to the windows of ``length`` words at the surviving starts."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            hashes = window_hashes(words.hashes, length)
            runs = batch.column("runs")
            low, high = (runs.flatten().field(i).to_numpy().astype(np.int64) for i in (0, 1))
            row = np.repeat(np.arange(batch.num_rows), runs.value_lengths().to_numpy())
            sizes = high - low + 1
            inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(low, sizes)
            row = np.repeat(row, sizes)
            yield pa.RecordBatch.from_arrays([
                pa.array(hashes[words.first[row] + inside].view(np.int64)), batch.column("id").take(pa.array(row)),
                *[pa.array(inside.astype(np.int32))] * 2], names=["key", "id", "low", "high"])

    return windows


def cut_words(texts: pa.Array, runs: pa.Array, window: int, separator: str | None) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(words, removed words, remaining text) of each text, whose repeated windows start in ``runs``.

    With a separator the kept words are joined by it; without one they keep the white space
    that follows them.
    """
    words = split_words(texts)
    count = np.diff(words.first)
    row = np.repeat(np.arange(len(count)), runs.value_lengths().fill_null(0).to_numpy())
    low, high = (runs.flatten().field(i).to_numpy().astype(np.int64) + words.first[row] for i in (0, 1))
    change = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(change, low, 1)
    np.add.at(change, high + window, -1)
    gone = np.cumsum(change)[:-1] > 0
    removed = np.bincount(words.rows()[gone], minlength=len(count))
    data, kept = words.data, np.flatnonzero(~gone)
    edge = np.zeros(len(data) + 1, np.int8)
    if separator is None:
        rows = words.rows()
        last = np.concatenate([rows[1:] != rows[:-1], [True]])[: len(rows)]
        until = np.where(last, words.offsets[1:][rows], np.append(words.begins[1:], len(data))[: len(rows)])
        np.add.at(edge, words.begins[gone], 1)
        np.add.at(edge, until[gone], -1)
        keep = np.cumsum(edge, dtype=np.int8)[:-1] == 0
    else:
        np.add.at(edge, words.begins[kept], 1)
        np.add.at(edge, words.ends[kept], -1)
        rows = words.rows()[kept]
        between = words.ends[kept[:-1]][rows[1:] == rows[:-1]]
        keep = np.cumsum(edge, dtype=np.int8)[:-1] > 0
        keep[between] = True
        data = data.copy()
        data[between] = ord(separator)
    offsets = np.concatenate([[0], np.cumsum(keep)])[words.offsets]
    text = pa.LargeStringArray.from_buffers(len(count), pa.py_buffer(offsets.astype(np.int64).tobytes()), pa.py_buffer(data[keep].tobytes()))
    return count, removed, text.cast(pa.string())


def without_repeats(docs: DataFrame, window: int = WINDOW, separator: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the words that repeated windows cover: key, n_words, n_removed, kept_text.

    ``separator`` (one character) joins the kept words; by default they keep their white space.
    A null text reads as empty. Keys are whole numbers, never null and not repeated; other
    columns are not read.
    """
    source = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    length = window
    while length > SHORTEST:
        length = -(-length // 2)
    form = "key long, id long, low int, high int"
    found = stored(source.mapInArrow(_chosen(length, window), form), "windows")
    while True:
        owners = stored(found.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last"), "repeated-windows")
        again = found.join(owners, "key")
        if length == window:
            again = again.where("id > first")
        runs = stored(again.groupBy("id").agg(F.collect_list(F.struct("low", "high")).alias("runs")), "runs")
        if length == window or runs.isEmpty():
            break
        length = min(2 * length, window)
        touched = source.join(broadcast_if_small(runs.select("id")), "id", "left_semi")
        found = stored(touched.join(runs, "id").mapInArrow(_extended(length), form), "windows")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            count, removed, left = cut_words(batch.column("text"), batch.column("runs"), window, separator)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(count), pa.array(removed), left], names=["id", "n_words", "n_removed", "kept_text"])

    # Only documents that lose words meet their windows; the others stay where they are.
    touched = broadcast_if_small(runs.select("id"))
    whole = source.join(touched, "id", "left_anti").withColumn("runs", F.lit(None).cast("array<struct<low: int, high: int>>"))
    parts = source.join(touched, "id", "left_semi").join(runs, "id")
    return whole.unionByName(parts).mapInArrow(cut, "id long, n_words long, n_removed long, kept_text string").withColumnRenamed("id", key)
