"""Text scoring with a weighted backoff automaton over word n-grams.

Tokens are words (A-Z lower-cased) and one end for each text; words never seen in training are
one token. Every n-gram of up to three words that training has at least ``LEAST_COUNT`` times is
a state, however large the corpus. A seen next word is an arc to a longer state and carries its
smoothed probability; any other word takes the failure arc to the next shorter context, which
carries the weight left there for unseen words (absolute discounting).

Each text is walked once from left to right. The state carried along is the last two words, and
the automaton is never in one place: slices of texts ask for the arcs that they need. Their
triples of neighbouring words travel once, each with its count in training, to buckets by the
first two. There the counts add up, and every slice gets back the counts of its own arcs in the
order in which it asked, so answers carry neither words nor ids. Buckets grow in number with the
corpus, not in size. The most frequent words have short numbers, which all tasks know.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsmith.llm.storage import stored
from claimsmith.llm.words import mixed, slices, split_words

LEAST_COUNT = 2
#: Words making up at least one token in this many get a short number: four million at most,
#: which take 64 MB in a task.
FREQUENT_SHARE = 1 << 22
DISCOUNT = 0.5
END = np.uint64(1)
#: The short numbers begin here; 0 stands for no word, and other words are their hash.
FIRST_NUMBER = 2
#: About how many tokens of all texts one bucket gets.
BUCKET_GRAMS = 1 << 20
_PAIR_BASE = np.uint64(0x9E3779B97F4A7C15)
#: What a row holds; rows of one slice or bucket are read in this order.
FACTS, WORDS, ARCS = range(3)
MESSAGE = "bucket int, kind int, slice long, data binary, texts binary"


def find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted key in sorted keys, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def chances(counts: np.ndarray, total: int, kinds: int) -> np.ndarray:
    """Smoothed probabilities of tokens by training count; 0 stands for any unseen token."""
    return np.where(counts > 0, counts - DISCOUNT, max(DISCOUNT * kinds, DISCOUNT)) / max(total, 1)


def left_over(times: np.ndarray, halves: np.ndarray) -> np.ndarray:
    """The weight of contexts' failure arcs, from their count and twice the discounted count of their arcs."""
    return np.maximum(1 - halves / np.maximum(2 * times, 1), 1e-9)


def arc_halves(counts: np.ndarray) -> np.ndarray:
    """Twice the discounted count of each n-gram, a whole number; 0 if it is no state."""
    return np.where(counts >= LEAST_COUNT, 2 * counts - 2 * DISCOUNT, 0)


def packed(*columns: np.ndarray) -> bytes:
    """Equally long columns of whole numbers in few bytes: bytes of one rank lie together, compressed."""
    rows = np.stack([np.asarray(c).astype(np.uint64, copy=False) for c in columns])
    planes = np.ascontiguousarray(rows.view(np.uint8).reshape(-1, 8).T)
    return rows.shape[1].to_bytes(8, "little") + (pa.compress(planes, "zstd", asbytes=True) if rows.size else b"")


def unpacked(data: bytes, columns: int) -> np.ndarray:
    """The columns given to ``packed``, one a row."""
    size = int.from_bytes(data[:8], "little")
    if not size:
        return np.zeros((columns, 0), np.uint64)
    planes = np.frombuffer(pa.decompress(data[8:], 8 * columns * size, "zstd"), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.uint64).reshape(columns, size)


def joined(before: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Keys of n-grams by the keys of all their words but the last and the last."""
    return mixed(before * _PAIR_BASE + last)


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> np.uint64(20)) % np.uint64(buckets)).astype(np.int32)


def triples(codes: np.ndarray, first: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The different triples of neighbouring tokens in texts, in order of their buckets.

    Returns where triples begin in the texts, which of the different ones begins there, those
    (one column each) and their buckets. A text's last triple is its last two tokens and a 0.
    """
    last = np.zeros(len(codes) + 1, dtype=bool)
    last[first[1:] - 1] = True
    at = np.flatnonzero(~last[:-1])
    after = np.append(codes, np.uint64(0))[at + 2]
    after[last[at + 1]] = 0
    found = np.stack([codes[at], codes[at + 1], after])
    bucket = bucket_of(joined(found[0], found[1]), buckets)
    order = np.lexsort((*found[::-1], bucket))
    new = np.append(True, (found[:, order[1:]] != found[:, order[:-1]]).any(axis=0))[: len(order)]
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    return at, which, found[:, order[new]], bucket[order[new]]


def rare_words(codes: np.ndarray, numbered: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Like ``triples`` for the words without a short number: places, which, words and buckets."""
    at = np.flatnonzero((codes < FIRST_NUMBER) | (codes >= FIRST_NUMBER + numbered))
    words, which = np.unique(codes[at], return_inverse=True)
    bucket = bucket_of(mixed(words), buckets)
    order = np.argsort(bucket, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return at, place[which], words[order], bucket[order]


def messages(kind: int, slice_id: int, bucket: np.ndarray, columns: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket with its part of the columns; buckets are in order."""
    used, begins = np.unique(bucket, return_index=True)
    parts = [packed(*part) for part in np.split(columns, begins[1:], axis=1)] if len(used) else []
    return _rows([(b, kind, slice_id, part, None) for b, part in zip(used.tolist(), parts, strict=True)])


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    types = {"bucket": pa.int32(), "kind": pa.int32(), "slice": pa.int64(), "data": pa.binary(), "texts": pa.binary()}
    columns = zip(*rows, strict=True) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)], names=list(types))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            yield tuple(value.as_py() for value in row)


def _texts(packed_texts: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids and flags (1: learned from, 2: without id) of a slice's texts, and where each begins."""
    ids, flags, lengths = unpacked(packed_texts, 3).view(np.int64)
    return ids, flags, np.concatenate([[0], np.cumsum(lengths)])


def _by(rows: DataFrame, column: str, parts: int) -> DataFrame:
    return rows.repartition(parts, column).sortWithinPartitions(*dict.fromkeys([column, "kind", "bucket"]))


def token_counts(texts: DataFrame) -> DataFrame:
    """How often each token occurs in ``texts``: key and n."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            keys, n = np.unique(split_words(batch.column("text"), fold_case=True).hashes, return_counts=True)
            keys, n = np.append(keys, END), np.append(n, batch.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])

    return texts.mapInArrow(counted, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each slice's triples: their count, their first two words' count and the halves of the arcs there.

    One more row a bucket has the halves of the arcs that leave single words.
    """
    for bucket, rows in groupby(_read(batches), key=lambda row: row[0]):
        owners, asked = zip(*((row[2], unpacked(row[3], 4)) for row in rows), strict=True)
        ends = np.cumsum([part.shape[1] for part in asked])
        first, second, third, n = np.concatenate(asked, axis=1)
        del asked
        pair = joined(first, second)
        _, one, whole = np.unique(joined(pair, third), return_index=True, return_inverse=True)
        _, of_pair, pair = np.unique(pair, return_index=True, return_inverse=True)
        times, pair_times = np.bincount(whole, n), np.bincount(pair, n)
        halves = np.bincount(pair[one], np.where(third[one] > 0, arc_halves(times), 0), len(pair_times))
        for owner, begin, end in zip(owners, [0, *ends[:-1]], ends, strict=True):
            w, p = whole[begin:end], pair[begin:end]
            yield _rows([(bucket, ARCS, owner, packed(times[w], pair_times[p], halves[p]), None)])
        words, at = np.unique(first[of_pair], return_inverse=True)
        yield _rows([(bucket, FACTS, None, packed(words, np.bincount(at, arc_halves(pair_times))), None)])


def informed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each slice's rare words: their count and the halves of their arcs, 0 if training lacks them."""
    held, facts = -1, np.zeros((3, 0), np.uint64)
    for (bucket, kind), rows in groupby(_read(batches), key=lambda row: row[:2]):
        if kind == FACTS:
            facts = np.concatenate([unpacked(row[3], 3) for row in rows], axis=1)
            held, facts = bucket, facts[:, np.argsort(facts[0])]
            continue
        for row in rows:
            at = find(facts[0] if held == bucket else facts[0, :0], unpacked(row[3], 1)[0])
            known = facts[1:, at] if held == bucket and facts.size else np.zeros((2, len(at)), np.uint64)
            yield _rows([(bucket, WORDS, row[2], packed(*np.where(at >= 0, known, 0)), None)])


def scored(docs: DataFrame, learn_from: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of whole texts, learned from the rows where ``learn_from`` holds.

    One row for each row given, repeated keys and null keys included: n_tokens, n_known (tokens
    seen in training), train_tokens, base_score (add-one single words) and score (the
    automaton's). A null text is empty and has the end alone; without training rows every score
    is 0. Other columns are not read.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"), F.coalesce(learn_from, F.lit(False)).alias("learn"))
    counts = stored(token_counts(source.where("learn").select("text")), "token-counts")
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = F.col("n") >= total / FREQUENT_SHARE
    table = counts.where(frequent).toPandas().sort_values(["n", "key"], ascending=[False, True])
    by_number = table["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(by_number)
    numbers = spark.sparkContext.broadcast((by_number[order], (order + FIRST_NUMBER).astype(np.uint64)))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, short = numbers.value
        slice_id = TaskContext.get().partitionId() << 32
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), fold_case=True)
            tokens = np.insert(words.hashes, words.first[1:], END)
            at = find(keys, tokens)
            codes = np.where(at >= 0, short[at], tokens) if len(keys) else tokens
            ids = batch.column("id")
            flags = batch.column("learn").to_numpy(zero_copy_only=False) + 2 * ids.is_null().to_numpy(zero_copy_only=False)
            texts = packed(ids.fill_null(0).to_numpy().view(np.uint64), flags, np.diff(words.first) + 1)
            yield _rows([(len(codes), FACTS, slice_id, packed(codes), texts)])
            slice_id += 1

    # The written slices fix which texts ask together, whatever order the source is read in later.
    walks = stored(source.mapInArrow(coded, MESSAGE), "coded-texts")
    tokens = walks.agg(F.sum(F.col("bucket").cast("long"))).first()[0] or 0
    buckets, word_buckets = tokens // BUCKET_GRAMS + 1, kinds // BUCKET_GRAMS + 1
    numbered = len(by_number)

    def ask_arcs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, slice_id, data, texts in _read(batches):
            _, flags, first = _texts(texts)
            at, which, found, bucket = triples(unpacked(data, 1)[0], first, buckets)
            learned = np.repeat(flags & 1, np.diff(first))[at]
            times = np.bincount(which, learned, len(bucket)).astype(np.uint64)
            yield messages(ARCS, slice_id, bucket, np.vstack([found, times]))

    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, slice_id, data, _ in _read(batches):
            _, _, words, bucket = rare_words(unpacked(data, 1)[0], numbered, word_buckets)
            yield messages(WORDS, slice_id, bucket, words[None])

    def halves_by_word(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, short = numbers.value
        full = keys[np.argsort(short)]
        for row in _read(batches):
            words, halves = unpacked(row[3], 2)
            short_ones = (words >= FIRST_NUMBER) & (words < FIRST_NUMBER + len(full))
            words[short_ones] = full[words[short_ones].astype(np.int64) - FIRST_NUMBER]
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(halves.view(np.int64))], names=["key", "halves"])

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            facts = np.stack([c.to_numpy().view(np.uint64) for c in batch.columns])
            bucket = bucket_of(mixed(facts[0]), word_buckets)
            order = np.argsort(bucket, kind="stable")
            yield messages(FACTS, -1, bucket[order], facts[:, order])

    arcs = stored(_by(walks.mapInArrow(ask_arcs, MESSAGE), "bucket", buckets).mapInArrow(answered, MESSAGE), "arcs")
    halves = arcs.where(F.col("kind") == FACTS).mapInArrow(halves_by_word, "key long, halves long").groupBy("key").agg(F.sum("halves").alias("halves"))
    words = stored(counts.join(halves, "key", "left").select("key", "n", F.coalesce("halves", F.lit(0)).alias("halves")), "words")
    table = words.where(frequent).toPandas().sort_values(["n", "key"], ascending=[False, True])
    facts = spark.sparkContext.broadcast(table[["n", "halves"]].to_numpy(float).T)
    rare = words.where(~frequent).mapInArrow(told, MESSAGE).unionByName(walks.mapInArrow(ask_words, MESSAGE))

    def walked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(_read(batches), key=lambda row: row[2]):
            _, _, _, data, texts = next(rows)
            codes, (ids, flags, first) = unpacked(data, 1)[0], _texts(texts)
            answers = {WORDS: [np.zeros((2, 0), np.uint64)], ARCS: [np.zeros((3, 0), np.uint64)]}
            for _, kind, _, data, _ in rows:
                answers[kind].append(unpacked(data, len(answers[kind][0])))
            known = np.zeros((2, len(codes)))
            at, which, _, _ = rare_words(codes, numbered, word_buckets)
            known[:, at] = np.concatenate(answers[WORDS], axis=1)[:, which]
            short = np.ones(len(codes), dtype=bool)
            short[at] = False
            known[:, short] = facts.value[:, codes[short].astype(np.int64) - FIRST_NUMBER]
            n, halves = known
            at, which, _, _ = triples(codes, first, buckets)
            times, pair_times, pair_halves = np.concatenate(answers[ARCS], axis=1).astype(float)[:, which]
            # An arc's own weight, and the failure arc's times what the shorter context gives the word.
            chance = chances(n, total, kinds)
            chance[at + 1] = arc_halves(pair_times) / np.maximum(2 * n[at], 1) + left_over(n, halves)[at] * chance[at + 1]
            inside = ~np.isin(at + 1, first[1:] - 1, assume_unique=True)
            ends = at[inside] + 2
            chance[ends] = (arc_halves(times) / np.maximum(2 * pair_times, 1))[inside] + left_over(pair_times, pair_halves)[inside] * chance[ends]
            sums = [np.add.reduceat(x, first[:-1]) for x in ((n > 0).astype(np.int64), np.log10((n + 1) / (total + kinds + 1)), np.log10(chance) if total else np.zeros(len(n)))]
            yield pa.RecordBatch.from_arrays([pa.array(ids, mask=flags >= 2), pa.array(np.diff(first)), *map(pa.array, sums)],
                                             names=["id", "n_tokens", "n_known", "base_score", "score"])

    replies = _by(rare, "bucket", word_buckets).mapInArrow(informed, MESSAGE).unionByName(arcs.where(F.col("kind") == ARCS))
    walk = _by(walks.withColumn("bucket", F.lit(0)).unionByName(replies), "slice", buckets)
    out = walk.mapInArrow(walked, "id long, n_tokens long, n_known long, base_score double, score double")
    return out.select(F.col("id").alias(key), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
