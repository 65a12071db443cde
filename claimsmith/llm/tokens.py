"""Token counts by a compiled finite-state tokenizer, and the splitting both token jobs share.

A byte-level BPE tokenizer first splits a text into pieces (a word with its leading blank, a
run of digits, of signs, of white space) and then merges bytes inside each piece. Both steps
are finite-state:

* A position starts a piece depending on the characters next to it only, so all positions
  of a text are decided at once.
* :class:`CountingTransducer` reads a piece byte by byte. Its states hold which vocabulary
  entries may still be growing and the last token before each; every transition carries how
  many tokens the byte adds or takes away. States are compiled when first reached.

A text is counted in chunks. A chunk's map is (open head, tokens between, open tail): what it
does to any text around it. :func:`composed` joins neighbouring maps and is associative, so the
maps of a text combine as a parallel prefix scan does, in any grouping.
"""

from __future__ import annotations

import json
import os
import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.llm.words import slices, span_hashes, text_bytes

LETTER, DIGIT, SIGN, BLANK, SPACE = range(1, 6)
#: Unicode's White_Space characters besides the blank.
SPACES = [*range(0x09, 0x0E), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]
#: Pieces whose tokens a task remembers; beyond it the memory starts afresh.
REMEMBERED = 500_000
CHUNK_CHARS = 1 << 20


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every Unicode character."""
    general = "".join(map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))).encode()[::2]
    table = np.full(sys.maxunicode + 1, SIGN, np.uint8)
    for kind, letter in ((LETTER, b"L"), (DIGIT, b"N")):
        table[np.frombuffer(general, "S1") == letter] = kind
    table[SPACES] = SPACE
    table[0x20] = BLANK
    return table


def piece_starts(chars: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Which characters start a piece; ``heads`` marks each text's first character."""
    kind = _classes()[chars]
    white = kind >= BLANK
    start = heads.copy()
    if len(chars) < 2:
        return start
    same = ~heads[1:]
    before, after = white[:-1], white[1:]
    start[1:] |= same & after & ~before
    start[1:] |= same & ~after & ~before & (kind[1:] != kind[:-1])
    start[1:] |= same & ~after & (kind[:-1] == SPACE)
    start[:-1] |= same & before & ~after
    # An apostrophe that starts a piece takes an ending such as 'll with it.
    for at in np.flatnonzero(start & (chars == ord("'"))):
        for ending in CONTRACTIONS:
            stop = at + 1 + len(ending)
            if stop <= len(chars) and not heads[at + 1 : stop].any() and all(chars[at + 1 + i] == ord(x) for i, x in enumerate(ending)):
                start[at + 1 : stop] = False
                if stop < len(chars) and not white[stop]:
                    start[stop] = True
                break
    return start


def split_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where the pieces of all texts begin, and each text's first piece."""
    chars = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    heads = np.zeros(len(chars), dtype=bool)
    heads[np.searchsorted(lead, offsets[:-1][np.diff(offsets) > 0])] = True
    begins = lead[piece_starts(chars, heads)]
    return begins, np.searchsorted(begins, offsets)


class CountingTransducer:
    """Counts the tokens of one piece; compiled from the merges of a byte-level BPE file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        shown = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in printable)}
        self.byte_of = {c: b for b, c in shown.items()}
        raw = lambda text: bytes(self.byte_of[c] for c in text)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {(raw(a), raw(b)): i for i, (a, b) in enumerate(merges)}
        # The vocabulary as a tree of bytes: node -> {byte: node}; a node may end a token.
        self.children: list[dict[int, int]] = [{}]
        self.token: list[bytes | None] = [None]
        for entry in {bytes([b]) for b in range(256)} | {a + b for a, b in self.ranks}:
            node = 0
            for byte in entry:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                    self.token.append(None)
                node = self.children[node][byte]
            self.token[node] = entry
        self.follows: dict[tuple[bytes, bytes], bool] = {}
        start = ((0, b"", 0),)
        self.states, self.ids, self.arcs = [start], {start: 0}, {}

    def merged(self, text: bytes) -> list[bytes]:
        """The tokens of a short text by the merge rules themselves."""
        parts = [text[i : i + 1] for i in range(len(text))]
        never = len(self.ranks)
        ranks = [self.ranks.get(pair, never) for pair in zip(parts, parts[1:], strict=False)]
        while ranks and (rank := min(ranks)) < never:
            at = ranks.index(rank)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = self.ranks.get((parts[at - 1], parts[at]), never)
            if at < len(ranks):
                ranks[at] = self.ranks.get((parts[at], parts[at + 1]), never)
        return parts

    def _stands(self, last: bytes, token: bytes) -> bool:
        """Whether ``token`` stays a token of its own right after ``last``."""
        if (known := self.follows.get((last, token))) is None:
            known = self.follows[last, token] = self.merged(last + token) == ([last, token] if last else [token])
        return known

    def _compiled(self, state: int, byte: int) -> tuple[int, int]:
        """The transition on a byte: next state and tokens added."""
        grown = [(self.children[node].get(byte), last, tokens) for node, last, tokens in self.states[state]]
        grown = [g for g in grown if g[0] is not None]
        token, tokens = next((self.token[node], tokens + 1) for node, last, tokens in grown if self.token[node] and self._stands(last, self.token[node]))
        key = (*((node, last, n - tokens) for node, last, n in grown if self.children[node]), (0, token, 0))
        if key not in self.ids:
            self.ids[key] = len(self.states)
            self.states.append(key)
        arc = self.arcs[state << 8 | byte] = (self.ids[key], tokens)
        return arc

    def count(self, piece: bytes) -> int:
        state = total = 0
        arcs = self.arcs
        for byte in piece:
            arc = arcs.get(state << 8 | byte)
            state, added = arc or self._compiled(state, byte)
            total += added
        return total


class PieceMemory:
    """Values of pieces by hash: computed once per task and looked up for whole columns."""

    def __init__(self, values_of: Callable[[list[bytes]], list], dtype: type):
        self.values_of, self.dtype = values_of, dtype
        self.keys, self.values = np.zeros(0, np.uint64), np.zeros(0, dtype)

    def lookup(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The value of every piece."""
        keys, first, place = np.unique(span_hashes(data, begins, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), dtype=bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != keys[inside]
        values = np.zeros(len(keys), self.dtype)
        values[~new] = self.values[at[~new]]
        whole = data.tobytes()
        values[new] = self.values_of([whole[begins[i] : ends[i]] for i in first[new]])
        if len(self.keys) + new.sum() > REMEMBERED:
            self.keys, self.values = keys, values
        elif new.any():
            self.keys, self.values = (np.insert(old, at[new], more[new]) for old, more in ((self.keys, keys), (self.values, values)))
        return values[place]


def shipped(spark: SparkSession, path: str) -> str:
    """Send a tokenizer file to every executor; its name there is for ``SparkFiles.get``."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def special_strings(path: str) -> list[str]:
    with open(path, encoding="utf-8") as file:
        return [t["content"] for t in json.load(file)["added_tokens"]]


ChunkMap = tuple[bytes, int | None, bytes]


class TextCounter:
    """Counts the tokens of texts through chunk maps."""

    def __init__(self, path: str):
        self.transducer = CountingTransducer(path)
        self.special = special_strings(path)
        self.memory = PieceMemory(lambda pieces: [self.transducer.count(p) for p in pieces], np.int64)

    def count_pieces(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each text, none of which holds a special string."""
        begins, first = split_pieces(data, offsets)
        sums = np.concatenate([[0], np.cumsum(self.memory.lookup(data, begins, np.append(begins[1:], len(data))))])
        return sums[first[1:]] - sums[first[:-1]]

    def counted(self, text: bytes) -> int:
        return int(self.count_pieces(np.frombuffer(text, np.uint8), np.array([0, len(text)]))[0])

    def chunk_map(self, chunk: str) -> ChunkMap:
        """What a chunk does to its surroundings.

        A piece always begins where white space follows a character that is none, whatever
        comes before. Text before the first such place and after the last stays open; a
        chunk without one is all open (tokens None).
        """
        chars = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        white = _classes()[chars] >= BLANK
        cuts = np.flatnonzero(white[1:] & ~white[:-1]) + 1
        if not len(cuts):
            return chunk.encode(), None, b""
        low, high = int(cuts[0]), int(cuts[-1])
        return chunk[:low].encode(), self.counted(chunk[low:high].encode()), chunk[high:].encode()

    def composed(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks; associative."""
        if left[1] is None and right[1] is None:
            return self.chunk_map((left[0] + right[0]).decode())
        if left[1] is None:
            head = self.chunk_map((left[0] + right[0]).decode())
            return (head[0], right[1], right[2]) if head[1] is None else (head[0], head[1] + self.counted(head[2]) + right[1], right[2])
        if right[1] is None:
            tail = self.chunk_map((left[2] + right[0]).decode())
            return (left[0], left[1], tail[0]) if tail[1] is None else (left[0], left[1] + self.counted(tail[0]) + tail[1], tail[2])
        return left[0], left[1] + self.counted(left[2] + right[0]) + right[1], right[2]

    def count_long(self, text: str) -> int:
        """Tokens of one text from the maps of its chunks, combined pair by pair."""
        maps = [self.chunk_map(text[i : i + CHUNK_CHARS]) for i in range(0, len(text), CHUNK_CHARS)]
        while len(maps) > 1:
            maps = [self.composed(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        head, tokens, tail = maps[0] if maps else (b"", None, b"")
        return self.counted(head) + (tokens or 0) + self.counted(tail)

    def count_column(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text of a column; a special string inside a text is one token."""
        texts = texts.cast(pa.large_string()).fill_null("")
        apart = np.zeros(len(texts), dtype=bool)
        for special in self.special:
            apart |= pc.match_substring(texts, special).to_numpy(zero_copy_only=False)
        apart |= pc.greater(pc.binary_length(texts), CHUNK_CHARS).to_numpy(zero_copy_only=False)
        counts = self.count_pieces(*text_bytes(pc.if_else(pa.array(apart), "", texts)))
        for i in np.flatnonzero(apart):
            parts = [texts[int(i)].as_py()]
            for special in self.special:
                parts = [x for part in parts for x in part.split(special)]
            text = texts[int(i)].as_py()
            counts[i] = sum(map(self.count_long, parts)) + sum(text.count(s) for s in self.special)
        return counts


@lru_cache(maxsize=1)
def text_counter(name: str) -> TextCounter:
    """One counter a worker process, so that later tasks find its states compiled."""
    return TextCounter(SparkFiles.get(name))


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 512, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    ``tokenizer`` is the path of a byte-level BPE ``.json`` file on the driver. Counts equal
    what its library gives for the whole text without added special tokens. Null and empty
    texts have none. Repeated keys give repeated rows; other columns are not read.
    """
    name = shipped(docs.sparkSession, tokenizer)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = text_counter(name)
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pc.binary_length(batch.column("text").fill_null("")).cast(pa.int64()),
                pa.array(counter.count_column(batch.column("text")), pa.int64())], names=["id", "n_bytes", "n_tokens"])

    source = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return source.mapInArrow(counted, "id long, n_bytes long, n_tokens long").select(
        F.col("id").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
