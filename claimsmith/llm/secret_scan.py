"""Secrets in texts, found through a trigram index.

Each rule is a regular expression. What its matches must contain is derived from it as a Boolean
query over trigrams: one of several sets, each wholly. The texts of a batch get an inverted index
of the trigrams that rules ask for; a rule intersects their postings and only the texts left are
searched with its expression. A rule whose matches need no trigram, such as a long hexadecimal
number, searches every text. So the index saves work and never changes a result.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.llm.words import slices, text_bytes

#: A set of trigrams that a match contains as a whole, ASCII letters in lower case.
Trigrams = frozenset[bytes]
#: Spellings of a rule kept apart; beyond this a part of it counts as any text.
SPELLINGS = 64
ANY_TEXT = ("", "")


@dataclass(frozen=True)
class Rule:
    """A kind of secret: an expression and how many characters a group of it must have."""

    kind: str
    pattern: str
    ignore_case: bool = False
    group: int = 0
    least: int = 0

    def compiled(self) -> re.Pattern[str]:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0))


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", True, 2, 8),
    Rule("access", "AKIA[A-Z0-9]{12,}"),
    Rule("hex", "[0-9a-f]{32,}"),
    Rule("private_key", "-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("host_token", "gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}"),
)


def _joined(heads: list[tuple[str, ...]], tails: list[tuple[str, ...]]) -> list[tuple[str, ...]]:
    """Every spelling of one part followed by every spelling of the next."""
    if len(heads) * len(tails) > SPELLINGS:
        tails = [ANY_TEXT]
    return [(*head[:-1], head[-1] + tail[0], *tail[1:]) for head in heads for tail in tails]


def _spellings(parsed) -> list[tuple[str, ...]]:
    """The literal stretches of each way to match, in order, with any text between them."""
    out = [("",)]
    for op, value in parsed:
        name = str(op)
        if name == "LITERAL":
            part = [(chr(value),)]
        elif name == "IN" and len(value) <= 8 and all(str(kind) == "LITERAL" for kind, _ in value):
            part = [(chr(code),) for _, code in value]
        elif name == "SUBPATTERN":
            part = _spellings(value[-1])
        elif name == "BRANCH":
            part = [spelling for branch in value[1] for spelling in _spellings(branch)]
        elif name in ("MAX_REPEAT", "MIN_REPEAT") and value[:2] == (0, 1):
            part = [("",), *_spellings(value[2])]
        elif name in ("MAX_REPEAT", "MIN_REPEAT") and value[0] > 0:
            part = [(*spelling, "") for spelling in _spellings(value[2])]
        elif name in ("AT", "ASSERT", "ASSERT_NOT"):
            part = [("",)]
        else:
            part = [ANY_TEXT]
        out = _joined(out, part if len(part) <= SPELLINGS else [ANY_TEXT])
    return out


def trigram_query(pattern: str) -> set[Trigrams] | None:
    """Sets of trigrams of which each match holds one wholly; None if a match may hold no trigram."""
    options = set()
    for spelling in _spellings(_parser.parse(pattern)):
        texts = [part.encode("utf-8").lower() for part in spelling]
        options.add(frozenset(text[i : i + 3] for text in texts for i in range(len(text) - 2)))
    return None if frozenset() in options else {x for x in options if not any(other < x for other in options)}


def _code(trigram: bytes) -> int:
    return int.from_bytes(trigram, "big")


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def postings(texts: pa.Array, wanted: np.ndarray) -> dict[int, np.ndarray]:
    """The rows that hold each wanted trigram; ``wanted`` marks trigrams by their code."""
    data, offsets = text_bytes(texts)
    if len(data) < 3:
        return {}
    low = _LOWER[data].astype(np.int32)
    codes = low[:-2] << 16 | low[1:-1] << 8 | low[2:]
    at = np.flatnonzero(wanted[codes])
    row = np.searchsorted(offsets, at, side="right") - 1
    inside = at + 3 <= offsets[row + 1]
    pairs = np.unique(codes[at[inside]].astype(np.int64) * len(texts) + row[inside])
    trigrams, first = np.unique(pairs // len(texts), return_index=True)
    return dict(zip(trigrams.tolist(), np.split(pairs % len(texts), first[1:]), strict=True)) if len(pairs) else {}


def candidates(index: dict[int, np.ndarray], query: set[Trigrams] | None, rows: int) -> np.ndarray:
    """The rows that satisfy a trigram query."""
    if query is None:
        return np.arange(rows)
    nothing = np.zeros(0, np.int64)
    found = [reduce(np.intersect1d, [index.get(_code(t), nothing) for t in option]) for option in query]
    return reduce(np.union1d, found).astype(np.int64)


def _scanner(rules: tuple[Rule, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    queries = [trigram_query(rule.pattern) for rule in rules]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(1 << 24, dtype=bool)
        wanted[[_code(t) for query in queries for option in query or () for t in option]] = True
        expressions = [rule.compiled() for rule in rules]
        for batch in slices(batches, "text"):
            texts = batch.column("text")
            index = postings(texts, wanted)
            found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
            for at, (rule, expression, query) in enumerate(zip(rules, expressions, queries, strict=True)):
                for row in candidates(index, query, len(texts)).tolist():
                    for match in expression.finditer(texts[row].as_py() or ""):
                        if match.end(rule.group) - match.start(rule.group) >= rule.least:
                            found[row].append((match.start(), at, match.end()))
            spans = [[{"kind": rules[at].kind, "start": start, "end": end} for start, at, end in sorted(row)] for row in found]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, kind)], names=["id", "spans"])

    return scan


def secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its secrets: key, spans (kind, start, end).

    Spans count characters, the end excluded, and are ordered by start, then by the order of
    the rules. Of one rule they are the leftmost ones that don't overlap; a match whose group is
    too short is dropped but still covers its text. A null text has no spans. Rows with equal
    keys are scanned each by itself; other columns are not read.
    """
    source = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    form = f"id {source.schema['id'].dataType.simpleString()}, spans array<struct<kind: string, start: long, end: long>>"
    return source.mapInArrow(_scanner(rules), form).withColumnRenamed("id", key)
