"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit a linear classifier over letter n-grams
tells the languages with a 1 from those with a 0. A text's classifier outputs are compared
with all codewords under a logistic loss, weighted by how well each bit separates the
languages it was learned on; the nearest codeword wins. A few wrong bits don't change the
winner, and a near tie is flagged.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsmith.llm.words import slices, text_bytes

BUCKETS = 1 << 16
UNKNOWN = "und"
#: Bits of a codeword once there are too many languages for all splits.
CODE_BITS = 48
#: Evidence of one text counts as that of this many n-grams at most, for they overlap.
FULL_EVIDENCE = 30
AMBIGUOUS_BELOW = 0.3


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all letter trigrams of all texts, and each text's first; other signs read as one blank."""
    data, offsets = text_bytes(texts)
    data = data.copy()
    upper = (data >= 65) & (data <= 90)
    upper[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)  # capitals of Latin-1
    data[upper] += 32
    data[(data < 97) | ((data > 122) & (data < 128))] = 32
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    blank = data == 32
    keep = ~blank
    keep[1:] |= ~blank[:-1]
    keep |= edge[:-1]
    sums = np.concatenate([[0], np.cumsum(keep)])
    first, data = sums[offsets], data[keep].astype(np.uint32)
    # A text's own first letters follow a blank, not the text before.
    padded = np.concatenate([np.full(2, 32, np.uint32), data])
    one, two = padded[1:-1].copy(), padded[:-2].copy()
    begins = first[:-1][np.diff(first) > 0]
    one[begins], two[begins] = 32, 32
    two[begins[begins + 1 < len(two)] + 1] = 32
    code = (two << np.uint32(16)) | (one << np.uint32(8)) | data
    return ((code * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64), first


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 a language: every split in two if they are few, else seeded random ones."""
    if languages <= 6:
        splits = [(1, *bits) for bits in product((1, -1), repeat=languages - 1) if -1 in bits]
        return np.array(splits or [(1,) * languages]).T
    rng = np.random.default_rng(0)
    while True:
        code = rng.choice((-1, 1), (languages, CODE_BITS))
        if len(np.unique(code, axis=0)) == languages and (np.abs(code.sum(axis=0)) < languages).all():
            return code


class Decoder:
    """The learned bit classifiers and their decoding."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages, self.code = languages, codewords(len(languages))
        share = (counts + 0.05) / (counts + 0.05).sum(axis=1, keepdims=True)
        ones, zeros = (np.stack([share[self.code[:, b] == sign].mean(axis=0) if (self.code[:, b] == sign).any() else share.mean(axis=0)
                                 for b in range(self.code.shape[1])]) for sign in (1, -1))
        self.weights = np.log(ones / zeros)
        self.trust = np.abs(share @ self.weights.T).mean(axis=0) + 1e-9
        self.trust /= self.trust.mean()

    def decide(self, found: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each text: the nearest codeword, its share of belief and its lead over the next."""
        sizes = np.diff(first)
        outputs = np.empty((len(sizes), len(self.weights)))
        for bit, weights in enumerate(self.weights):
            sums = np.concatenate([[0], np.cumsum(weights[found])])
            outputs[:, bit] = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(sizes, 1) * np.minimum(sizes, FULL_EVIDENCE)
        loss = (self.trust * np.logaddexp(0, -outputs[:, None, :] * self.code)).sum(axis=2)
        belief = np.exp(loss.min(axis=1, keepdims=True) - loss)
        belief /= belief.sum(axis=1, keepdims=True)
        ranked = np.sort(belief, axis=1)
        lead = ranked[:, -1] - (ranked[:, -2] if belief.shape[1] > 1 else 0)
        return loss.argmin(axis=1), ranked[:, -1], lead


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def learn(docs: DataFrame, text: str = "text", lang: str = "lang") -> Decoder | None:
    """Fit the bit classifiers on all given rows with a language; None if there are none.

    Tasks count n-grams by language; the driver gets one number for each language and bucket.
    """
    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null and text is not null")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches, "text"):
            found, first = grams(batch.column("text"))
            langs = batch.column("lang").dictionary_encode()
            owner = np.repeat(langs.indices.to_numpy(), np.diff(first))
            names = langs.dictionary.to_pylist()
            counts = np.bincount(owner * BUCKETS + found, minlength=len(names) * BUCKETS).reshape(-1, BUCKETS)
            for name, row in zip(names, counts, strict=True):
                totals[name] = totals.get(name, 0) + row
        for name, row in totals.items():
            at = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(row[at])], names=["lang", "gram", "n"])

    table = labelled.mapInArrow(counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    if not languages:
        return None
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, table["lang"].to_numpy(str)), table["gram"]] = table["n"]
    return Decoder(languages, counts)


def identify(docs: DataFrame, learn_from: Column, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Predict the language of every whole text: key, lang_pred, score (0 to 1) and ambiguous.

    Learns from the rows where ``learn_from`` holds and the language is known. A text that is
    null, has no letter, or finds no language learned is ``und`` with score 0. Predictions use
    the text alone; rows keep their number, repeated or not; other columns are not read.
    """
    decoder = learn(docs.where(learn_from), text, lang)
    shared = docs.sparkSession.sparkContext.broadcast(decoder)

    def decided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*(model.languages if model else []), UNKNOWN], dtype=object)
        for batch in slices(batches, "text"):
            winner, score = np.full(batch.num_rows, -1), np.zeros(batch.num_rows)
            lead = score
            if model:
                winner, score, lead = model.decide(*grams(batch.column("text")))
            known = batch.column("spoken").to_numpy(zero_copy_only=False) & (winner >= 0)
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(names[np.where(known, winner, -1)], pa.string()), pa.array(np.where(known, score, 0.0)),
                pa.array(known & (lead < AMBIGUOUS_BELOW))], names=["id", "lang_pred", "score", "ambiguous"])

    source = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"),
                         has_letter(F.col(text)).alias("spoken"))
    return source.mapInArrow(decided, "id long, lang_pred string, score double, ambiguous boolean").withColumnRenamed("id", key)
