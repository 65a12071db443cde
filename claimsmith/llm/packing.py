"""Packing documents into fixed-length training sequences by cutting-stock column generation.

Every document's token ids, closed by an end id, are cut into full sequences and a rest. The
rests are stock to be cut from sequences: their lengths are counted in classes, a linear
program over patterns (how many rests of each class share a sequence) finds the fewest
sequences, and a knapsack dynamic programme finds patterns worth adding. Rounded patterns are
then handed out to the documents by their rank in their class.

The driver sees the histogram only, one number for each class whatever the input. Ranks come
from small groups of a class and their running totals, so a class that holds most documents is
still ranked by many tasks.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimsmith.llm.storage import stored
from claimsmith.llm.tokens import PieceMemory, shipped, special_strings, split_pieces
from claimsmith.llm.words import slices, text_bytes

SEQUENCE = 2048
END_ID = 1
#: Lengths are counted in steps of this many tokens; a rest may leave up to 15 unused.
GRAIN = 16
#: Rows of one class that are ranked in one go.
RANKED_TOGETHER = 100_000


class TextEncoder:
    """Token ids of whole columns of text, as the tokenizer file's own library gives them."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.special = special_strings(path)
        # The same vocabulary as ranks, for pieces: its merges are numbered in vocabulary order.
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
        ranks = {bytes(byte_of[c] for c in entry): i for entry, i in vocabulary.items() if entry not in self.special}
        pieces = tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.memory = PieceMemory(
            lambda found: [np.array(pieces.encode_ordinary(p.decode()), "<u4").tobytes() for p in found], object)

    def encode_column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order and where each text's begin; a null text has none."""
        texts = texts.cast(pa.large_string()).fill_null("")
        apart = np.zeros(len(texts), dtype=bool)
        for special in self.special:
            apart |= pc.match_substring(texts, special).to_numpy(zero_copy_only=False)
        data, offsets = text_bytes(pc.if_else(pa.array(apart), "", texts))
        begins, first = split_pieces(data, offsets)
        pieces = self.memory.lookup(data, begins, np.append(begins[1:], len(data))).tolist()
        sizes = np.concatenate([[0], np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4)])
        ids, first = np.frombuffer(b"".join(pieces), "<u4"), sizes[first]
        if apart.any():
            parts = [ids[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
            for i in np.flatnonzero(apart):
                parts[i] = np.array(self.library.encode(texts[int(i)].as_py(), add_special_tokens=False).ids, "<u4")
            ids, first = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        return ids, first


@lru_cache(maxsize=1)
def text_encoder(name: str) -> TextEncoder:
    """One encoder a worker process, so that later tasks find its pieces known."""
    return TextEncoder(SparkFiles.get(name))


def _cut(ids: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """(start, length, CRC-32) of the pieces of one document."""
    return [(a, min(length, len(ids) - a), zlib.crc32(ids[a : a + length].tobytes())) for a in range(0, len(ids), length)]


def best_pattern(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The knapsack's most valuable filling with sizes that may repeat."""
    best, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(sizes, room, side="right")
        best[room] = best[room - 1]
        if fits:
            values = best[room - sizes[:fits]] + worth[:fits]
            at = int(values.argmax())
            if values[at] > best[room] + 1e-12:
                best[room], taken[room] = values[at], at
    pattern, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            pattern[taken[room]] += 1
            room -= sizes[taken[room]]
    return float(best[capacity]), pattern


def inverted(matrix: np.ndarray) -> np.ndarray:
    """The inverse by elimination; for so small a matrix a threaded library waits more than it works."""
    size = len(matrix)
    both = np.hstack([matrix, np.eye(size)])
    for i in range(size):
        at = i + int(np.abs(both[i:, i]).argmax())
        both[[i, at]] = both[[at, i]]
        both[i] /= both[i, i]
        factors = both[:, i].copy()
        factors[i] = 0
        both -= np.outer(factors, both[i])
    return both[:, size:]


def patterns(demand: dict[int, int], capacity: int, rounds: int = 20_000) -> list[tuple[dict[int, int], int]]:
    """How to cut the wanted sizes from as few lengths of ``capacity`` as column generation finds.

    Returns (size -> how many, times to use) for each pattern; every wanted size is cut exactly
    as often as wanted. ``rounds`` bounds the generated patterns; an early end is still a
    valid packing.
    """
    sizes = np.array(sorted(demand), np.int64)
    if not len(sizes):
        return []
    wanted = np.array([demand[int(s)] for s in sizes], float)
    basis = np.diag((capacity // sizes).astype(float))
    times = wanted / np.diag(basis)
    for turn in range(rounds):
        if turn % 100 == 0:  # afresh now and then, so that rounding errors don't add up
            inverse = inverted(basis)
            times = np.einsum("ij,j->i", inverse, wanted)
        worth = inverse.sum(axis=0)
        value, column = best_pattern(sizes, worth, capacity)
        # No packing beats the present one by more than this many sequences.
        if np.maximum(times, 0).sum() * (1 - 1 / value) < max(0.5, 1e-4 * times.sum()):
            break
        change = np.einsum("ij,j->i", inverse, column.astype(float))
        steps = np.where(change > 1e-9, np.maximum(times, 0) / np.where(change > 1e-9, change, 1), np.inf)
        out = int(steps.argmin())
        times = times - steps[out] * change
        times[out] = steps[out]
        basis[:, out] = column
        inverse[out] /= change[out]
        change[out] = 0
        inverse -= np.outer(change, inverse[out])
    whole = np.floor(np.maximum(times, 0) + 1e-9).astype(np.int64)
    left = wanted.astype(np.int64) - basis.astype(np.int64) @ whole
    for i in np.flatnonzero(left < 0):  # rounding noise may overshoot by a pattern
        while left[i] < 0:
            use = next(p for p in range(len(sizes)) if whole[p] and basis[i, p])
            whole[use] -= 1
            left += basis[:, use].astype(np.int64)
    found = [({int(s): int(n) for s, n in zip(sizes, basis[:, p], strict=True) if n}, int(whole[p])) for p in range(len(sizes)) if whole[p]]
    # What the rounding leaves, largest first into the first sequence with room.
    rooms, open_ones = np.zeros(0, np.int64), []
    for size, count in zip(sizes[::-1].tolist(), left[::-1].tolist(), strict=True):
        for _ in range(count):
            at = np.flatnonzero(rooms >= size)
            if len(at):
                i = int(at[0])
            else:
                i, rooms = len(open_ones), np.append(rooms, capacity)
                open_ones.append({})
            rooms[i] -= size
            open_ones[i][size] = open_ones[i].get(size, 0) + 1
    return found + [(p, 1) for p in open_ones]


def _places(found: list[tuple[dict[int, int], int]]) -> dict[int, np.ndarray]:
    """For each size, rows (first rank, how many a sequence, first sequence) in rank order."""
    places: dict[int, list[tuple[int, int, int]]] = {}
    ranks: dict[int, int] = {}
    sequence = 0
    for pattern, times in found:
        for size, count in pattern.items():
            places.setdefault(size, []).append((ranks.get(size, 0), count, sequence))
            ranks[size] = ranks.get(size, 0) + count * times
        sequence += times
    return {size: np.array(rows, np.int64) for size, rows in places.items()}


def _ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each size from 0, in many small groups."""
    groups = pieces.count() // RANKED_TOGETHER + 16
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64("id", "start"), F.lit(groups)))
    counts = grouped.groupBy("size", "part").count()
    before = counts.select("size", "part", (F.sum("count").over(Window.partitionBy("size").orderBy("part")) - F.col("count")).alias("before"))
    order = Window.partitionBy("size", "part").orderBy("id", "start", "ids_crc32")
    return grouped.withColumn("within", F.row_number().over(order) - 1).join(before, ["size", "part"]).withColumn(
        "rank", F.col("within") + F.col("before"))


def packed(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every token of every document in one sequence of at most ``sequence`` tokens.

    ``tokenizer`` is the path of a byte-level BPE ``.json`` file on the driver. One row per
    piece: key, start (tokens of its document before it), length, ids_crc32 (of the ids as
    little-endian 32-bit numbers), doc_tokens, sequence_id and offset in the sequence. A null
    or empty text is its end id alone. Repeated keys are packed like other documents; columns
    besides key and text are not read.
    """
    name = shipped(docs.sparkSession, tokenizer)
    units = -(-sequence // GRAIN)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(name)
        for batch in slices(batches, "text"):
            ids, first = encoder.encode_column(batch.column("text"))
            rows = []
            for i, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
                rows += [(i, *piece, b - a + 1) for piece in _cut(np.append(ids[a:b], np.uint32(END_ID)).astype("<u4"), sequence)]
            at, start, length, crc, total = np.array(rows, np.int64).T
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(at)), *map(pa.array, (start, length, crc, total))],
                                             names=["id", "start", "length", "ids_crc32", "doc_tokens"])

    source = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    pieces = stored(source.mapInArrow(cut, "id long, start long, length long, ids_crc32 long, doc_tokens long")
                    .withColumn("size", F.ceil(F.col("length") / GRAIN).cast("int")), "pieces")
    histogram = {row["size"]: row["count"] for row in pieces.groupBy("size").count().collect()}
    places = _places(patterns(histogram, units))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = (batch.column(c).to_numpy() for c in ("size", "rank"))
            out = np.zeros(len(size), np.int64)
            for one in np.unique(size):
                at = np.flatnonzero(size == one)
                rows = places[int(one)]
                row = rows[np.searchsorted(rows[:, 0], rank[at], side="right") - 1]
                out[at] = row[:, 2] + (rank[at] - row[:, 0]) // row[:, 1]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(out)], names=[*batch.schema.names[:5], "sequence_id"])

    facts = ["id", "start", "length", "ids_crc32", "doc_tokens"]
    given = _ranked(pieces).select(*facts, "size", "rank").mapInArrow(
        placed, "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long")
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "id", "start", "ids_crc32").rowsBetween(Window.unboundedPreceding, 0)
    return given.withColumn("offset", F.sum("length").over(inside) - F.col("length")).withColumnRenamed("id", key)
