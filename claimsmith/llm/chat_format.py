"""Chat records of several layouts as one training text with a loss mask.

A record's nested field paths are hashed into a fingerprint, which selects the declarative
mapping that turns this layout into canonical turns (role, text). A new layout is one more
entry in ``LAYOUTS``.

A turn is written as ``<turn>role``, a line break, the text, ``</turn>`` and a line break.
Inside roles and texts a backslash becomes two and ``<`` becomes ``\\l``; in a role a line break
becomes ``\\n``. So no text can hold a mark, and reading reverses it exactly. The loss mask says for each assistant turn how many
characters to skip in it and how many to learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn>", "</turn>\n"
LEARNED_ROLE = "assistant"

#: Field paths of a layout and the SQL that makes its turns from the record ``r``.
LAYOUTS = {
    "messages[].content,messages[].role":
        "transform(variant_get(r, '$.messages', 'array<struct<role: string, content: string>>'), m -> struct(m.role as role, m.content as text))",
    "conversations[].from,conversations[].value":
        "transform(variant_get(r, '$.conversations', 'array<struct<`from`: string, value: string>>'), m -> struct("
        "case m.`from` when 'human' then 'user' when 'gpt' then 'assistant' else m.`from` end as role, m.value as text))",
    "prompt,response":
        "array(struct('user' as role, variant_get(r, '$.prompt', 'string') as text), struct('assistant' as role, variant_get(r, '$.response', 'string') as text))",
    "instruction,output":
        "array(struct('user' as role, variant_get(r, '$.instruction', 'string') as text), struct('assistant' as role, variant_get(r, '$.output', 'string') as text))",
    "input,instruction,output":
        "array(struct('user' as role, concat_ws('\\n', variant_get(r, '$.instruction', 'string'), nullif(variant_get(r, '$.input', 'string'), '')) as text), "
        "struct('assistant' as role, variant_get(r, '$.output', 'string') as text))",
}


def fingerprint(record: Column) -> Column:
    """A hash of the record's nested field paths, whatever the values' types."""
    shape = F.schema_of_variant(record)
    # OBJECT<a: ARRAY<OBJECT<b: STRING>>> becomes {a:[{b:}]}: names and nesting without types.
    for pattern, by in ((r"ARRAY<OBJECT<([^<>]*)>>", "[$1]"), (r"^OBJECT<(.*)>$", "$1"), (r": [A-Z]+(\(\d+,\d+\))?", ""), (r": \[", "[")):
        shape = F.regexp_replace(shape, pattern, by)
    return F.xxhash64(shape)


def _shape(paths: str) -> str:
    """The text that :func:`fingerprint` hashes for a layout's paths."""
    parts = [p.split("[].") for p in paths.split(",")]
    if len(parts[0]) == 1:
        return ", ".join(p[0] for p in parts)
    return f"{parts[0][0]}[{', '.join(p[1] for p in parts)}]"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<"), F.lit("\\l"))


def unescaped(text: Column) -> Column:
    return F.array_join(F.transform(F.split(text, r"\\\\"), lambda part: F.replace(F.replace(part, F.lit("\\l"), F.lit("<")), F.lit("\\n"), F.lit("\n"))), "\\")


def formatted(records: DataFrame, key: str, record: str = "record") -> DataFrame:
    """Format JSON records: key, formatted and loss, an array of (turn, skip, chars).

    ``turn`` counts from 0. Null roles and texts are empty. A record that is null, no JSON or of
    an unknown layout gives null in both columns, and its row stays; repeated keys are separate
    records; other columns are not read.
    """
    cases = F.lit(None).cast("array<struct<role: string, text: string>>")
    for paths, mapping in LAYOUTS.items():
        cases = F.when(F.col("print") == F.xxhash64(F.lit(_shape(paths))), F.expr(mapping)).otherwise(cases)
    turns = records.select(F.col(key).alias("id"), F.try_parse_json(record).alias("r")).withColumn("print", fingerprint(F.col("r"))).select("id", cases.alias("turns"))
    clean = F.transform("turns", lambda t: F.struct(
        F.replace(escaped(F.coalesce(t["role"], F.lit(""))), F.lit("\n"), F.lit("\\n")).alias("role"), escaped(F.coalesce(t["text"], F.lit(""))).alias("text")))
    written = F.array_join(F.transform("turns", lambda t: F.concat(F.lit(OPEN), t["role"], F.lit("\n"), t["text"], F.lit(CLOSE))), "")
    mask = F.filter(F.transform("turns", lambda t, i: F.when(t["role"] == LEARNED_ROLE, F.struct(
        i.alias("turn"), F.lit(len(OPEN) + len(LEARNED_ROLE) + 1).alias("skip"), F.length(t["text"]).alias("chars")))), lambda m: m.isNotNull())
    return turns.select("id", clean.alias("turns")).select(F.col("id").alias(key), written.alias("formatted"), mask.alias("loss"))


def read_back(text: Column) -> Column:
    """The turns (role, text) of a formatted text."""
    parts = F.split(text, CLOSE)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda p: F.struct(
        unescaped(F.substring_index(F.substr(p, F.lit(len(OPEN) + 1)), "\n", 1)).alias("role"),
        unescaped(F.substr(p, F.instr(p, F.lit("\n")) + 1)).alias("text")))


def learned_text(text: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    parts = F.split(text, CLOSE)
    return F.array_join(F.transform(loss, lambda m: unescaped(F.substr(F.get(parts, m["turn"]), m["skip"] + 1, m["chars"]))), "")


def records_of_turns(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Rows of (key, turn, role, text) as one JSON record a conversation, in turn order."""
    message = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    ordered = turns.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("turn", message.alias("m")))).alias("rows"))
    return ordered.select(key, F.to_json(F.struct(F.col("rows.m").alias("messages"))).alias("record"))
