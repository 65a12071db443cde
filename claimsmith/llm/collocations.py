"""Words that occur together more often than their single frequencies suggest.

The corpus is cut into shards. Each shard gets an FM-index over word numbers: the words sorted by
what follows them, to a fixed depth, together with the word before each (its Burrows-Wheeler
transform). All intervals of equal phrases are extended at once: one step back to the word
before lengthens every phrase to the left, and the order of what follows splits the result to the
right. That gives each phrase of the shard with its count.

Counts are added up over the shards twice. First only hashes of phrases are counted, which are
short, and a bit array of bounded size marks those frequent enough. Then the marked phrases are
counted as texts. A hash that two phrases share lets one too many through the first time and is
settled by the second count, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsmith.llm.storage import stored
from claimsmith.llm.words import mixed, span_hashes, text_bytes

#: Bytes that end a piece, and those that end a word inside one.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
WORD_ENDS = b" \t"
#: Words in one index, and text bytes read for the next few of them.
SHARD_WORDS = 2_000_000
SHARD_BYTES = 3 << 20
#: Hashes are added up in buckets, one for so many bytes of text.
BUCKET_BYTES = 4 << 20
#: The bit array has this many places for each frequent phrase, but takes 32 MB at most.
PLACES = 32
MOST_PLACES = 1 << 28
BITS_A_ROW = 1 << 15

_BASE = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32
_ENDS_PIECE, _ENDS_WORD = (np.isin(np.arange(256), list(marks)) for marks in (PIECE_ENDS, PIECE_ENDS + WORD_ENDS))


class ShardText:
    """The words of some texts: their bytes, hashes and a number for each distinct word.

    ``numbers`` has 0 wherever one piece ends and another begins; ``word`` gives the word at
    each place of it.
    """

    def __init__(self, texts: pa.Array, groups: pa.Array) -> None:
        raw, offsets = text_bytes(texts)
        self.data = _FOLD[raw]
        inside = ~_ENDS_WORD[self.data]
        edge = np.zeros(len(inside) + 1, dtype=bool)
        edge[offsets] = True
        begins = inside & edge[:-1]
        begins[1:] |= inside[1:] & ~inside[:-1]
        ends = inside & edge[1:]
        ends[:-1] |= inside[:-1] & ~inside[1:]
        self.begins, self.ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.row = np.searchsorted(offsets, self.begins, side="right") - 1
        self.groups = groups.dictionary_encode()
        codes = self.groups.indices.to_numpy(zero_copy_only=False)
        names, name_offsets = text_bytes(self.groups.dictionary)
        salt = span_hashes(names, name_offsets[:-1], name_offsets[1:])
        # The same word of two groups counts as two words.
        self.hashes = mixed(span_hashes(self.data, self.begins, self.ends) ^ mixed(salt + np.uint64(1))[codes[self.row]])
        piece = np.searchsorted(np.flatnonzero(_ENDS_PIECE[self.data]), self.begins)
        new = np.ones(len(piece), dtype=bool)
        new[1:] = (piece[1:] != piece[:-1]) | (self.row[1:] != self.row[:-1])
        place = np.arange(len(new)) + np.cumsum(new)
        self.word = np.zeros(place[-1] + 1 if len(place) else 0, dtype=np.int64)
        self.word[place] = np.arange(len(place))
        self.numbers = np.zeros(len(self.word), dtype=np.int32)
        self.numbers[place] = np.unique(self.hashes, return_inverse=True)[1] + 1

    def phrase_hashes(self, at: np.ndarray, length: int) -> np.ndarray:
        value = np.full(len(at), length, dtype=np.uint64)
        for step in range(length):
            value = value * _BASE + self.hashes[self.word[at + step]]
        return mixed(value)

    def phrase_texts(self, at: np.ndarray, length: int) -> pa.Array:
        """The words of each phrase joined by one blank."""
        first = self.word[at]
        parts = [self._words(first + step) for step in range(length)]
        return pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string()))

    def phrase_groups(self, at: np.ndarray) -> pa.Array:
        return self.groups.dictionary.take(self.groups.indices.take(pa.array(self.row[self.word[at]])))

    def _words(self, word: np.ndarray) -> pa.Array:
        sizes = self.ends[word] - self.begins[word]
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        source = np.arange(offsets[-1]) + np.repeat(self.begins[word] - offsets[:-1], sizes)
        return pa.LargeStringArray.from_buffers(len(word), pa.py_buffer(offsets.tobytes()), pa.py_buffer(self.data[source].tobytes()))


def phrases(numbers: np.ndarray, longest: int, own: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(words, place of one occurrence, count) of all phrases of 1 to ``longest`` words.

    ``numbers`` has 0 between pieces. Occurrences that begin at ``own`` or later are left to the
    next shard.
    """
    places = np.flatnonzero(numbers)
    order = places[np.argsort(numbers[places], kind="stable")]
    interval = np.zeros(len(order), dtype=np.int32)
    word = numbers[order]
    for length in range(1, longest + 1):
        if length > 1:
            before = numbers[np.maximum(order - 1, 0)] * (order > 0)
            extended = np.flatnonzero(before)
            step = extended[np.argsort(before[extended], kind="stable")]
            order, interval, word = order[step] - 1, interval[step], before[step]
        if not len(order):
            return
        new = np.ones(len(order), dtype=bool)
        new[1:] = (word[1:] != word[:-1]) | (interval[1:] != interval[:-1])
        first = np.flatnonzero(new)
        counts = np.add.reduceat((order < own).astype(np.int64), first)
        yield length, order[first][counts > 0], counts[counts > 0]
        interval = np.cumsum(new, dtype=np.int32)


def _shards(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[tuple[ShardText, np.ndarray, int, int]]:
    """Each shard as (its text, word numbers, how many of them are its own, where they start)."""
    def ready(rows: list[pa.RecordBatch]) -> Iterator[tuple[ShardText, np.ndarray, int, int]]:
        table = pa.Table.from_batches(rows).combine_chunks()
        text = ShardText(*(table.column(name).combine_chunks() for name in ("text", "lang")))
        for low in range(0, len(text.numbers), SHARD_WORDS):
            yield text, text.numbers[low : low + SHARD_WORDS + longest - 1], SHARD_WORDS, low

    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        _, offsets = text_bytes(batch.column("text"))
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + SHARD_BYTES - size, side="right")) - 1)
            held.append(batch.slice(low, high - low))
            size += int(offsets[high] - offsets[low])
            low = high
            if size >= SHARD_BYTES or low < batch.num_rows:
                yield from ready(held)
                held, size = [], 0
    if held:
        yield from ready(held)


def _hashed(longest: int, least: int, bits: int):
    """The hashes of each shard's phrases with their counts up to ``least``, a row per bucket of hashes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text, numbers, own, low in _shards(batches, longest):
            for length, at, counts in phrases(numbers, longest, own):
                keys, counts = text.phrase_hashes(at + low, length), np.minimum(counts, least).astype(np.min_scalar_type(least))
                bucket = (keys >> np.uint64(64 - bits)).astype(np.min_scalar_type((1 << bits) - 1))
                order = np.argsort(bucket, kind="stable")
                bucket = bucket[order]
                first = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
                yield pa.RecordBatch.from_arrays([
                    pa.array(bucket[first].astype(np.int64)), _packed(keys[order], first), _packed(counts[order], first),
                ], names=["bucket", "keys", "counts"])

    return count


def _packed(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """The bytes of stretches of an array, one value per stretch."""
    offsets = (np.append(first, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(values.tobytes())])


def _frequent(least: int):
    """The hashes of one bucket whose counts add up to ``least``."""
    def add_up(rows: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(rows.column("keys").to_pylist()), dtype=np.uint64)
        counts = np.frombuffer(b"".join(rows.column("counts").to_pylist()), dtype=np.min_scalar_type(least))
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        often = np.add.reduceat(counts[order].astype(np.int64), first) >= least
        return pa.table({"key": keys[first[often]].view(np.int64)})

    return add_up


def _text_counts(longest: int, marks):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = np.frombuffer(marks.value, dtype=np.uint8)
        mask = np.uint64(8 * len(places) - 1)
        for text, numbers, own, low in _shards(batches, longest):
            for length, at, counts in phrases(numbers, longest, own):
                if length == 1:
                    code = text.groups.indices.take(pa.array(text.row[text.word[at + low]])).to_numpy()
                    total = np.bincount(code, counts, len(text.groups.dictionary)).astype(np.int64)
                    yield _counted(text.groups.dictionary, pa.nulls(len(total), pa.string()), 0, total)
                bit = text.phrase_hashes(at + low, length) & mask
                kept = (places[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
                at, counts = at[kept] + low, counts[kept]
                yield _counted(text.phrase_groups(at), text.phrase_texts(at, length), length, counts)

    return count


def _counted(lang: pa.Array, phrase: pa.Array, words: int, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([lang.cast(pa.string()), phrase.cast(pa.string()), pa.array(np.full(len(counts), words, np.int32)), pa.array(counts)],
                                      names=["lang", "phrase", "words", "count"])


def _marks(frequent: DataFrame) -> bytes:
    """A bit array with the places of all keys set, of a size that the rows bound."""
    places = min(MOST_PLACES, max(BITS_A_ROW, 1 << (PLACES * frequent.count()).bit_length()))
    place = F.col("key").bitwiseAND(F.lit(places - 1))
    rows = frequent.groupBy(F.shiftright(place, 15).alias("row")).agg(F.bitmap_construct_agg(place.bitwiseAND(F.lit(BITS_A_ROW - 1))).alias("bits"))
    out = bytearray(places // 8)
    for row in rows.toLocalIterator():
        out[row["row"] * BITS_A_ROW // 8 : (row["row"] + 1) * BITS_A_ROW // 8] = row["bits"]
    return bytes(out)


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10, lang: str = "lang", text: str = "text") -> DataFrame:
    """The phrases of up to ``longest`` words that occur ``least`` times in a language: lang, phrase, words, count.

    Words are in lower case (A-Z) and joined by one blank. A row with 0 words and a null phrase
    counts all words of its language. A null text reads as empty, a null language as ``und``.
    """
    source = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(6, (size // BUCKET_BYTES).bit_length())
    hashed = source.mapInArrow(_hashed(longest, least, bits), "bucket long, keys binary, counts binary")
    frequent = stored(hashed.groupBy("bucket").applyInArrow(_frequent(least), "key long"), "frequent-phrases")
    marks = docs.sparkSession.sparkContext.broadcast(_marks(frequent))
    found = source.mapInArrow(_text_counts(longest, marks), "lang string, phrase string, words int, count long")
    return found.groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count")).where((F.col("count") >= least) | F.col("phrase").isNull())


def _rate(joint: str, left: str, right: str) -> F.Column:
    """floor(1,000,000 * joint^2 / (left * right)), exact for counts of up to 15 digits."""
    joint, left, right = (f"CAST({name} AS DECIMAL(15, 0))" for name in (joint, left, right))
    return F.expr(f"({joint} * {joint} * CAST(1000000 AS DECIMAL(7, 0))) DIV ({left} * {right})")


def _first_per_group(df: DataFrame, group: str, order: list[F.Column], most: int, parts: int) -> DataFrame:
    """The first rows of each group with their rank; parts of a group are cut down before they meet."""
    part = F.pmod(F.xxhash64("phrase"), F.lit(parts))
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order))
    few = df.withColumn("_part", part).withColumn("_at", within).where(F.col("_at") <= most).drop("_part", "_at")
    return few.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(F.col("rank") <= most)


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, inside_percent: int = 50, most: int = 2000, lang: str = "lang", text: str = "text") -> DataFrame:
    """The most strongly tied phrases of each language: lang, rank, phrase, a, l, r, n, score, longer.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut and ``n`` all words
    of the language; the score is floor(1,000,000 a^2 / (l r)). A phrase goes when one that is
    longer by a word on the left or right has at least ``inside_percent`` of its count;
    ``longer`` is the greatest such count (null without any frequent one). ``most`` phrases per
    language are returned, ties ordered by count, then text. Other columns are not read.
    """
    counts = stored(phrase_counts(docs, longest, least, lang, text), "phrase-counts")
    whole = counts.where("words > 1").withColumnRenamed("count", "a").withColumn("parts", F.split("phrase", " "))
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    cuts = whole.select("lang", "phrase", "words", "a", "parts", cut).select(
        "lang", "phrase", "words", "a", "k", F.array_join(F.slice("parts", 1, F.col("k")), " ").alias("head"),
        F.array_join(F.slice("parts", F.col("k") + 1, F.col("words")), " ").alias("tail"))
    for side, part in (("l", "head"), ("r", "tail")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("count").alias(side)), ["lang", part])
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(_rate("a", "l", "r").alias("score"), "k", "l", "r")).alias("cut"))
    shorter = F.explode(F.array(*[F.array_join(F.slice("parts", start, F.col("words") - 1), " ") for start in (1, 2)])).alias("phrase")
    extended = whole.where("words > 2").select("lang", "a", "words", "parts", shorter).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = weakest.join(extended, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a")))
    scored = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", "longer")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = _first_per_group(scored, "lang", [F.desc("score"), F.desc("a"), F.asc("phrase")], most, parts)
    totals = counts.where("words = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score", "longer")
