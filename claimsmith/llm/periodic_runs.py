"""Stretches of text that repeat themselves with a period, found through a dictionary of basic factors.

For each power of two L, every stretch of L words has a name, and equal stretches have the same
one. A run with a period from 2L - 1 to 4L - 2 holds a stretch that starts at a multiple of L and
recurs one period later. So the later occurrences of those stretches, which lie within a window
of twice their length, propose all periods; in a periodic text they form arithmetic progressions.
Each proposal is extended to both sides by comparing names, from the longest to the shortest, and
of the periods of one run the smallest stays. There are at most two proposals per word and length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.llm.repeated_passages import cut_words
from claimsmith.llm.words import slices, split_words

#: Words that a run has at least.
LEAST = 12


def _named(values: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Names for the values at the positions ``at`` and which positions repeat.

    A value that occurs once, and every other position, gets a negative name of its own.
    """
    names = -np.arange(1, size + 1, dtype=np.int32)
    if not len(at):
        return names, at
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    again = counts[inverse] > 1
    names[at[again]] = inverse[again]
    return names, at[again]


def basic_factors(words: np.ndarray, alone: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(names, repeating positions) of the stretches of 1, 2, 4, ... words, while any repeats.

    Positions in ``alone`` differ from every other one.
    """
    names, again = _named(words[~alone], np.flatnonzero(~alone), len(words))
    levels = []
    while len(again):
        levels.append((names, again))
        half = 1 << (len(levels) - 1)
        size = max(len(words) - 2 * half + 1, 0)
        at = again[again < size]
        at = at[names[at + half] >= 0]
        names, again = _named(names[at].astype(np.int64) * len(words) + names[at + half], at, size)
    return levels


def _proposals(names: np.ndarray, again: np.ndarray, length: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(position, period) for each stretch at a multiple of ``length`` and its later occurrences."""
    keys = np.sort(names[again].astype(np.int64) * size + again)
    anchors = again[again % length == 0]
    base = names[anchors].astype(np.int64) * size
    low = np.searchsorted(keys, base + np.minimum(anchors + 2 * length - 1, size))
    high = np.searchsorted(keys, base + np.minimum(anchors + 4 * length - 1, size))
    counts = high - low
    anchors = np.repeat(anchors, counts)
    inside = np.arange(len(anchors)) - np.repeat(np.cumsum(counts) - counts, counts)
    return anchors, keys[np.repeat(low, counts) + inside] % size - anchors


def _alike(levels: list[tuple[np.ndarray, np.ndarray]], left: np.ndarray, right: np.ndarray, forward: bool) -> np.ndarray:
    """How many words agree from both positions on, or before both."""
    total = np.zeros(len(left), dtype=np.int64)
    for level in reversed(range(len(levels))):
        names, step = levels[level][0], 1 << level
        a, b = (left + total, right + total) if forward else (left - total - step, right - total - step)
        fits = np.flatnonzero((a >= 0) & (b < len(names)))
        total[fits[names[a[fits]] == names[b[fits]]]] += step
    return total


def _unknown(at: np.ndarray, period: np.ndarray, length: int, runs: np.ndarray) -> np.ndarray:
    """Proposals that don't just repeat the period of a known run around them."""
    if not len(runs):
        return np.ones(len(at), dtype=bool)
    start, end, known = runs[np.argsort(runs[:, 0])].T
    farthest = np.maximum.accumulate(end)
    farthest = np.maximum.accumulate(np.where(end == farthest, np.arange(len(end)), 0))
    before = np.searchsorted(start, at, side="right") - 1
    run = farthest[np.maximum(before, 0)]
    return (before < 0) | (end[run] < at + period + length) | (period % known[run] != 0)


def periodic_runs(words: np.ndarray, alone: np.ndarray, least: int = LEAST) -> np.ndarray:
    """The maximal runs as rows (start, end, period), by start, then period.

    A run has at least ``least`` words and twice its smallest period, and no neighbouring
    word continues it.
    """
    levels = basic_factors(words, alone)
    found = np.zeros((0, 3), dtype=np.int64)
    for level, (names, again) in enumerate(levels):
        at, period = _proposals(names, again, 1 << level, len(words))
        unknown = _unknown(at, period, 1 << level, found)
        at, period = at[unknown], period[unknown]
        start = at - _alike(levels, at, at + period, False)
        end = at + period + _alike(levels, at, at + period, True)
        long = end - start >= np.maximum(least, 2 * period)
        found = np.concatenate([found, np.stack([start[long], end[long], period[long]], axis=1)])
        found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
        smallest = np.ones(len(found), dtype=bool)
        smallest[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
        found = found[smallest]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _runs_by_row(least: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts, rows = batch.column("text"), batch.num_rows
            words = split_words(texts)
            # One word that occurs nowhere else ends each text, so no run crosses texts.
            first = words.first + np.arange(rows + 1)
            sequence, alone = np.zeros(first[-1], dtype=np.uint64), np.zeros(first[-1], dtype=bool)
            alone[first[1:] - 1] = True
            sequence[~alone] = words.hashes
            start, end, period = periodic_runs(sequence, alone, least).T
            row = np.searchsorted(first, start, side="right") - 1
            offsets = pa.array(np.searchsorted(row, np.arange(rows + 1)).astype(np.int32))
            start, end = start - first[row], end - first[row]
            again = pa.StructArray.from_arrays([pa.array(start + period), pa.array(end)], names=["low", "high"])
            _, _, collapsed = cut_words(texts, pa.ListArray.from_arrays(offsets, again), 0, " ")
            runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, end - start, period)], names=["start", "length", "period"])
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(np.diff(words.first).astype(np.int64)), pa.ListArray.from_arrays(offsets, runs), collapsed,
            ], names=["id", "n_words", "runs", "collapsed_text"])

    return find


def without_periodic_runs(docs: DataFrame, least: int = LEAST, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its periodic runs: key, n_words, runs, collapsed_text.

    ``runs`` lists (start, length, period) in words from 0, by start, then period.
    ``collapsed_text`` has the words, joined by blanks, that no run holds after its first
    period. A null text reads as empty. Rows with equal keys are worked on each by itself;
    other columns are not read.
    """
    source = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    form = (f"id {source.schema['id'].dataType.simpleString()}, n_words long, "
            "runs array<struct<start: long, length: long, period: long>>, collapsed_text string")
    return source.mapInArrow(_runs_by_row(least), form).withColumnRenamed("id", key)
