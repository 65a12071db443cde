"""Words of whole texts as hash arrays, computed column-wise inside a task.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and
carriage return. Texts are worked on in blocks cut between words, so memory follows the
block size and not the text size, apart from a few numbers per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
#: Rows of one Arrow batch are handled in slices of about this many text bytes; the arrays
#: built for a slice take up to 50 times its size, in every worker process at once.
SLICE_BYTES = 1 << 20

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly (a bijection)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_codes(fold_case: bool) -> np.ndarray:
    folded = np.arange(256, dtype=np.uint64)
    if fold_case:
        folded[ord("A") : ord("Z") + 1] += np.uint64(32)
    return mixed(folded + np.uint64(1))


_CODES = {fold: _byte_codes(fold) for fold in (False, True)}


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the byte base and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_BYTE_BASE), -1, 1 << 64))
    up, down = np.full(size, _BYTE_BASE), np.full(size, inverse)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def _hashed(codes: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each stretch of codes, whatever lies before it."""
    up, down = _powers(1 << max(18, len(codes).bit_length()))
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    return mixed((sums[ends] - sums[begins]) * down[begins])


def span_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span of bytes; the spans are in order and don't overlap."""
    out = np.zeros(len(begins), dtype=np.uint64)
    low = 0
    while low < len(begins):
        start = int(begins[low])
        high = max(low + 1, int(np.searchsorted(ends, start + BLOCK_BYTES, side="right")))
        codes = _CODES[False][data[start : int(ends[high - 1])]]
        out[low:high] = _hashed(codes, begins[low:high] - start, ends[low:high] - start)
        low = high
    return out


@dataclass
class Words:
    """The words of a column of texts, in order; words ``first[i]:first[i + 1]`` are row i's."""

    data: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and each text's offsets in them; a null text is empty."""
    column = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8) if held else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """Hash every word of every text; ``fold_case`` reads A-Z as a-z."""
    data, offsets = text_bytes(texts)
    codes = _CODES[fold_case]
    parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    low = 0
    while low < len(data):
        high = min(low + BLOCK_BYTES, len(data))
        if high < len(data):
            high = _between_words(data, offsets, low, high)
        block = data[low:high]
        space = IS_SPACE[block]
        edge = np.zeros(len(block) + 1, dtype=bool)
        inside = offsets[np.searchsorted(offsets, low) : np.searchsorted(offsets, high, side="right")]
        edge[inside - low] = True
        edge[0] = edge[-1] = True
        after = edge[:-1].copy()
        after[1:] |= space[:-1]
        before = edge[1:].copy()
        before[:-1] |= space[1:]
        begins, ends = np.flatnonzero(~space & after), np.flatnonzero(~space & before) + 1
        parts.append((_hashed(codes[block], begins, ends), begins + low, ends + low))
        low = high
    hashes, begins, ends = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (
        np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    return Words(data, offsets, hashes, begins, ends, np.searchsorted(begins, offsets))


def _between_words(data: np.ndarray, offsets: np.ndarray, low: int, high: int) -> int:
    """The last cut in (low, high] that splits no word, or else the first one after."""
    spaces = np.flatnonzero(IS_SPACE[data[low:high]])
    text = offsets[np.searchsorted(offsets, high, side="right") - 1]
    best = max(low + int(spaces[-1]) + 1 if len(spaces) else low, int(text))
    if best > low:
        return best
    end = int(offsets[np.searchsorted(offsets, high)])
    while high < end:
        spaces = np.flatnonzero(IS_SPACE[data[high : min(high + BLOCK_BYTES, end)]])
        if len(spaces):
            return high + int(spaces[0])
        high = min(high + BLOCK_BYTES, end)
    return end


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive words, built by doubling; windows may span rows."""

    def joined(size: int) -> np.ndarray:
        if size == 1:
            return hashes
        half = size // 2
        part = joined(half)
        base = np.uint64(pow(int(_WORD_BASE), half, 1 << 64))
        both = part[: max(len(hashes) - 2 * half + 1, 0)] * base + part[half:][: max(len(hashes) - 2 * half + 1, 0)]
        if size % 2:
            both = both[: max(len(hashes) - size + 1, 0)] * _WORD_BASE + hashes[size - 1 :]
        return both

    return mixed(joined(length)[: max(len(hashes) - length + 1, 0)] + np.uint64(length))


def slices(batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets = np.zeros(batch.num_rows + 1, np.int64)
        np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), out=offsets[1:])
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, side="right")) - 1)
            yield batch.slice(low, high - low)
            low = high
