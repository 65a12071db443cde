"""Near-duplicate documents by SuperMinHash, banding, verification and union-find.

A document's set holds its distinct 5-word shingles (A-Z lower-cased); a shorter text is
one shingle, a text without words has the empty set and is linked with nothing. Two
documents are linked when 100 * |intersection| >= percent * |union|, confirmed on whole sets.

How the work stays linear in the input, whatever a group's size:

* Documents with equal sets form one class and are represented by their smallest id.
* A class's signature is cut into bands; classes sharing a band are candidates. A small
  bucket compares all its members. A large one compares every member with its most central
  member only, and is then divided again by further bands, so a large group of near copies
  is linked through its centres and through its closest relatives.
* What this leaves open in large buckets, an exact join on each set's rarest shingles finds.
  It compares only classes that aren't linked yet, and boilerplate that many texts share is
  never rare.
* Candidates are thinned by exact size bounds and by two bits of each signature value.

Signatures are probabilistic: a pair at the threshold shares no band with a chance below
one in 100,000.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsmith.llm.storage import stored
from claimsmith.llm.words import mixed, slices, split_words, window_hashes
from claimsmith.operators.joins import broadcast_if_small

SHINGLE_WORDS = 5
PERCENT = 85
SIGNATURE = 64
#: Bytes of text worked on at once; every shingle takes part in several arrays.
SLICE_BYTES = 1 << 18
#: Buckets up to this size compare all members; larger ones go through their centre.
SMALL_BUCKET = 8
#: How many bands a large bucket is divided by, one after the other.
DEPTH = 4


def band_width(percent: int) -> int:
    """The most signature values a band can have for a pair at the threshold to share one, but for one in 100,000."""
    return max((w for w in range(1, 9) if (1 - (percent / 100) ** w) ** (SIGNATURE // w) < 1e-5), default=1)


def most_differing(percent: int) -> int:
    """How many positions' two kept bits may differ: the mean at the threshold and 5.45 deviations."""
    unlike = 0.75 * (1 - percent / 100)
    return ceil(SIGNATURE * unlike + 5.45 * (SIGNATURE * unlike * (1 - unlike)) ** 0.5)


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, and where each text's set begins."""
    found = split_words(texts, fold_case=True)
    hashes = window_hashes(found.hashes, words)
    sets = []
    for low, high in zip(found.first[:-1], found.first[1:], strict=True):
        if high - low >= words:
            sets.append(np.unique(hashes[low : high - words + 1]))
        elif high > low:
            sets.append(window_hashes(found.hashes[low:high], int(high - low)))
        else:
            sets.append(np.zeros(0, np.uint64))
    first = np.zeros(len(sets) + 1, np.int64)
    np.cumsum([len(s) for s in sets], out=first[1:])
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), first


def super_minhash(elements: np.ndarray, first: np.ndarray, size: int = SIGNATURE) -> np.ndarray:
    """SuperMinHash signatures of many sets, one row each; empty sets stay infinite.

    Every element visits the positions in an order of its own; its value at its j-th
    position is j plus a random fraction, and each position keeps the least value. A set
    whose largest value is below j can't change any more and stops there, so a large set
    needs one or two visits an element instead of ``size``.
    """
    sets = len(first) - 1
    best = np.full(sets * size, np.inf)
    owner = np.repeat(np.arange(sets), np.diff(first))
    live = elements
    for j in range(size):
        open_sets = best.reshape(sets, size).max(axis=1, initial=-1) >= j
        keep = open_sets[owner]
        owner, live = owner[keep], live[keep]
        if not len(live):
            break
        # An odd step through a power of two visits each position once.
        place = ((live >> np.uint64(9)) | np.uint64(1)) * np.uint64(j) + (live >> np.uint64(33))
        fraction = (mixed(live + np.uint64(j * 2 + 1)) >> np.uint64(11)).astype(np.float64) * 2.0**-53
        np.minimum.at(best, owner * size + (place & np.uint64(size - 1)).astype(np.int64), fraction + j)
    return best.reshape(sets, size)


def _fingerprints(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """(id, text) to the set's size, two set hashes, band hashes and two bits a position."""
    for batch in slices(batches, "text", SLICE_BYTES):
        elements, first = shingle_sets(batch.column("text"))
        sizes = np.diff(first)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(elements, dtype=np.uint64)])
        other = np.concatenate([[np.uint64(0)], np.cumsum(mixed(elements), dtype=np.uint64)])
        values = mixed(super_minhash(elements, first).view(np.uint64))
        count = SIGNATURE // width
        bands = values[:, : count * width].reshape(len(sizes), count, width)
        keys = np.zeros(bands.shape[:2], np.uint64)
        for i in range(bands.shape[2]):
            keys = mixed(keys + bands[:, :, i])
        weights = np.uint64(1) << np.arange(SIGNATURE, dtype=np.uint64)
        bits = [(((values >> np.uint64(b)) & np.uint64(1)) * weights).sum(axis=1, dtype=np.uint64) for b in (5, 6)]
        yield pa.RecordBatch.from_arrays([
            batch.column("id"), pa.array(sizes),
            *(pa.array((s[first[1:]] - s[first[:-1]]).view(np.int64)) for s in (sums, other)),
            pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * count, pa.int32()), pa.array(keys.reshape(-1).view(np.int64))),
            *(pa.array(b.view(np.int64)) for b in bits),
        ], names=["id", "n", "h1", "h2", "bands", "b1", "b2"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) to each whole set as bytes."""
    for batch in slices(batches, "text", SLICE_BYTES):
        elements, first = shingle_sets(batch.column("text"))
        packed = [elements[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(packed, pa.binary())], names=["id", "elements"])


def _confirmed(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose whole sets reach the threshold."""
    for batch in batches:
        keep = []
        for left, right in zip(batch.column("left_set"), batch.column("right_set"), strict=True):
            a, b = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
            both = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * both >= percent * (len(a) + len(b) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _alike(other: str, percent: int) -> Column:
    """Whether a row's size and kept bits allow it to be linked with the one whose columns begin with ``other``."""
    bits = F.col("b1").bitwiseXOR(F.col(f"{other}b1")).bitwiseOR(F.col("b2").bitwiseXOR(F.col(f"{other}b2")))
    return (100 * F.least("n", f"{other}n") >= percent * F.greatest("n", f"{other}n")) & (F.bit_count(bits) <= most_differing(percent))


def candidate_pairs(classes: DataFrame, percent: int = PERCENT) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) worth comparing among classes (id, n, bands, b1, b2), and the ids in large buckets."""
    facts = ["id", "n", "b1", "b2"]
    rows = classes.select("id", F.posexplode("bands").alias("tree", "band")).select("id", "tree", F.xxhash64("tree", "band").alias("key"))
    pairs = crowded = None
    for depth in range(1, DEPTH + 1):
        counts = rows.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
        shared = rows.join(stored(counts, "bucket-sizes"), "key")
        if depth == 1:  # few classes share a band, so what else is known of them joins late
            shared = stored(shared, "shared").join(classes.select(*facts, "bands"), "id")
        shared = stored(shared, "buckets")
        # The centre of a large bucket is the member that meets most others over all its buckets.
        reach = stored(shared.groupBy("id").agg(F.sum("size").alias("reach")), "reach")
        centres = shared.join(reach, "id").groupBy("key").agg(
            F.max(F.struct("reach", -F.col("id"), *facts)).alias("c"))
        large = shared.where(F.col("size") > SMALL_BUCKET)
        stars = large.drop("bands").join(
            stored(centres.select("key", *(F.col(f"c.{x}").alias(f"c_{x}") for x in facts)), "centres"), "key")
        small = shared.where(F.col("size") <= SMALL_BUCKET).groupBy("key").agg(F.collect_list(F.struct(*facts)).alias("m"))
        small = small.select(F.explode("m").alias("x"), "m").select(
            *(F.col(f"x.{x}").alias(x) for x in facts), F.explode("m").alias("y")).select(
            *facts, *(F.col(f"y.{x}").alias(f"c_{x}") for x in facts)).where("id < c_id")
        found = stars.select(*small.columns).unionByName(small).where((F.col("id") != F.col("c_id")) & _alike("c_", percent)).select(F.least("id", "c_id").alias("a"), F.greatest("id", "c_id").alias("b"))
        pairs = found if pairs is None else pairs.unionByName(found)
        if depth == 1:
            crowded = stored(large.select("id").distinct(), "crowded")
        if large.isEmpty():
            break
        rows = large.select(*facts, "bands", "tree", F.xxhash64(
            "key", F.element_at("bands", F.pmod(F.col("tree") + depth, F.lit(SIGNATURE // band_width(percent))) + 1)).alias("key"))
    return pairs.distinct(), crowded


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, elements) to one row a shingle."""
    for batch in batches:
        for row, packed in zip(batch.column("id").to_pylist(), batch.column("elements"), strict=True):
            found = np.frombuffer(packed.as_buffer(), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), row)), pa.array(found)], names=["id", "shingle"])


def rare_shingle_pairs(members: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """All pairs (a, b) of members (id, n, b1, b2, root) with different roots that may reach the threshold.

    With shingles ordered from rare to frequent, two sets that reach it share one among the
    first of both. The smaller set needs fewer of them, for the larger has no less to share.
    """
    shingles = stored(sets.join(members.select("id"), "id", "left_semi").mapInArrow(_shingles, "id long, shingle long"), "shingles")
    counts = stored(shingles.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1"), "shingle-counts")
    # A shingle of one text comes first in the order and is met by nobody, so only the others move.
    shared = shingles.join(counts, "shingle").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("texts", "shingle"))).alias("s"))
    keys = shared.join(members, "id").select(*members.columns, F.size("s").alias("met"), F.posexplode("s").alias("at", "s"))
    place = F.col("at") + F.col("n") - F.col("met")
    keys = keys.where(place <= F.col("n") - F.ceil(F.col("n") * percent / 100)).select(
        *members.columns, F.col("s.shingle").alias("key"), (F.col("n") - place).alias("rest"), (place <= F.col("n") - F.ceil(F.col("n") * 2 * percent / (100 + percent))).alias("early"))
    keys = stored(keys, "rare-shingles")
    # Of two roots under one key, one isn't the key's main root: a linked group isn't compared with itself.
    main = keys.groupBy("key", "root").count().groupBy("key").agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.count("*").alias("roots"))
    keys = stored(keys.join(main.where("roots > 1").drop("roots"), "key"), "mixed-keys")
    other = keys.select("key", *(F.col(x).alias(f"o_{x}") for x in (*members.columns, "main", "rest")))
    small, stray = F.col("early"), F.col("root") != F.col("main")
    pairs = keys.where(small & stray).join(other, "key").unionByName(
        keys.where(small & ~stray).join(other.where("o_root != o_main"), "key"))
    # From the first common shingle on, two sets share at most what the shorter rest holds.
    enough = (100 + percent) * F.least("rest", "o_rest") >= percent * (F.col("n") + F.col("o_n"))
    return pairs.where((F.col("n") <= F.col("o_n")) & (F.col("root") != F.col("o_root")) & enough & _alike("o_", percent)).select(
        F.least("id", "o_id").alias("a"), F.greatest("id", "o_id").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """Union-find over links (a, b): each linked id and the smallest id it can reach.

    Every round hooks each root to its smallest neighbour, shortens the hooks by pointer
    jumping until they end in a root, and rewrites the links between roots; links inside
    one tree go. The links shrink each round until none is left.
    """
    left = stored(links.select("a", "b").where("a != b").distinct(), "links")
    parents = stored(left.select(F.col("a").alias("id")).union(left.select("b")).distinct().withColumn("root", F.col("id")), "parents")
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        hooks = stored(both.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("to")).select(
            "at", F.least("at", "to").alias("to")), "hooks")
        while True:
            upper = hooks.select(F.col("at").alias("to"), F.col("to").alias("next"))
            jumped = stored(hooks.join(upper, "to").select("at", F.col("next").alias("to"), (F.col("next") != F.col("to")).alias("moved")), "hooks")
            hooks = jumped.select("at", "to")
            if jumped.where("moved").isEmpty():
                break
        parents = stored(parents.join(hooks, parents.root == hooks.at, "left").select(
            "id", F.coalesce("to", "root").alias("root")), "parents")
        ends = left.join(hooks.toDF("a", "a_root"), "a").join(hooks.toDF("b", "b_root"), "b")
        left = stored(ends.select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b"))
                      .where("a != b").distinct(), "links")
    return parents


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """One row per document: key, n_shingles, component_id and kept.

    ``component_id`` is the smallest key reachable over links, ``kept`` marks the document
    that bears it. ``percent`` is the similarity from which documents are linked. A null or
    wordless text has 0 shingles and is its own component; a
    repeated key counts as repeated documents. Other columns of ``docs`` are not read.
    Keys are whole numbers and never null.
    """
    source = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    prints = stored(source.mapInArrow(lambda batches: _fingerprints(batches, band_width(percent)), "id long, n long, h1 long, h2 long, bands array<long>, b1 long, b2 long"), "fingerprints")
    classes = stored(prints.where("n > 0").groupBy("h1", "h2", "n").agg(
        F.min("id").alias("id"), *(F.first(x).alias(x) for x in ("bands", "b1", "b2"))), "classes")
    pairs, crowded = candidate_pairs(classes, percent)
    pairs = stored(pairs, "pairs")
    wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).union(crowded).distinct()
    sets = stored(source.join(broadcast_if_small(stored(wanted, "compared")), "id", "left_semi").mapInArrow(_sets, "id long, elements binary")
                  .dropDuplicates(["id"]), "sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return stored(pairs.join(sets.toDF("a", "left_set"), "a").join(sets.toDF("b", "right_set"), "b").mapInArrow(lambda batches: _confirmed(batches, percent), "a long, b long"), "confirmed")

    links = confirmed(pairs)
    roots = components(links)
    if not crowded.isEmpty():
        members = classes.join(crowded, "id", "left_semi").join(roots, "id", "left").select("id", "n", "b1", "b2", F.coalesce("root", "id").alias("root"))
        more = confirmed(stored(rare_shingle_pairs(stored(members, "members"), sets, percent), "pairs"))
        if not more.isEmpty():
            roots = components(links.unionByName(more))
    roots = roots.toDF("class_id", "root")
    labels = stored(classes.select("h1", "h2", "n", F.col("id").alias("class_id")).join(roots, "class_id", "left").select(
        "h1", "h2", "n", F.coalesce("root", "class_id").alias("component_id")), "labels")
    out = prints.select("id", "n", "h1", "h2").join(labels, ["h1", "h2", "n"], "left")
    return out.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")).withColumn(
        "kept", F.col("component_id") == F.col(key))
