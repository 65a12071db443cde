"""Delivered files of separated records whose quoted fields may hold line breaks.

A file is cut into blocks, so that a large one is read by many tasks. Whether a block begins
inside quotes follows from the number of quotes before it, and how many records end before it
likewise; both are prefix sums over one small row per block. Records that cross a cut are put
together again from their parts. Texts are handled as one character per byte until then, so a
cut inside a character does no harm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsmith.operators.joins import broadcast_if_small

BLOCK_BYTES = 1 << 20

# Up to and including the line feed that ends a record; the last part may lack it.
_RECORD = r'(?:[^"\n]++|"[^"]*+(?:"|\z))*+(?:\n|\z)'
_QUOTED = r'"[^"]*+(?:"|\z)'


def _count(text: Column, mark: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(mark), F.lit("")))


def records(files: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The records of each file as text without line end: file_id, record (from 0), text.

    ``files`` has ``file_id`` (not repeated) and the bytes in ``content``. A record ends at a
    line feed outside quotes, with a carriage return before it or not, or at the end of the file.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.octet_length("content") - 1, F.lit(0)), F.lit(block_bytes))
    parts = F.transform(starts, lambda at: F.decode(F.substring(F.col("content"), at + 1, F.lit(block_bytes)), "ISO-8859-1"))
    blocks = files.select("file_id", F.posexplode(parts).alias("block", "text"))
    opened = F.concat(F.lit('"'), F.col("text"))
    ends = [_count(F.regexp_replace(text, _QUOTED, ""), "\n").alias(name)
            for text, name in ((F.col("text"), "outside"), (opened, "inside"))]
    before = Window.partitionBy("file_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    states = (blocks.select("file_id", "block", _count(F.col("text"), '"').alias("quotes"), *ends)
              .withColumn("quoted", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1)
              .withColumn("ended", F.when(F.col("quoted"), F.col("inside")).otherwise(F.col("outside")))
              .select("file_id", "block", "quoted", F.coalesce(F.sum("ended").over(before), F.lit(0)).alias("first")))
    text = F.when(F.col("quoted"), opened).otherwise(F.col("text"))
    cut = blocks.join(states, ["file_id", "block"]).select(
        "file_id", "block", "quoted", "first", F.posexplode(F.regexp_extract_all(text, F.lit(_RECORD), F.lit(0))).alias("at", "part"))
    # The quote put before a block that begins inside quotes goes again.
    part = F.when(F.col("quoted") & (F.col("at") == 0), F.substr("part", F.lit(2))).otherwise(F.col("part"))
    whole = (cut.select("file_id", (F.col("first") + F.col("at")).alias("record"), F.struct("block", "at", part.alias("part")).alias("p"))
             .groupBy("file_id", "record").agg(F.array_sort(F.collect_list("p")).alias("parts")))
    joined = F.array_join("parts.part", "")
    return (whole.select("file_id", "record", joined.alias("text")).where(F.col("text") != "")
            .select("file_id", "record", F.decode(F.encode(F.regexp_replace("text", r"\r?\n\z", ""), "ISO-8859-1"), "UTF-8").alias("text")))


def fields(text: Column, separator: str) -> Column:
    """The fields of a record; quotes around one are removed and two inside stand for one."""
    pattern = rf'{separator}("[^"]*+(?:""[^"]*+)*+"|[^{separator}"]*+)'
    found = F.regexp_extract_all(F.concat(F.lit(separator), text), F.lit(pattern), F.lit(1))
    return F.transform(found, lambda f: F.when(f.startswith('"'), F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def read_separated(files: DataFrame, columns: list[str], separator: str = ";",
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The data records of each file, bound by its own header: file_id, record_number, columns.

    An empty field is NULL and so is a column that the header lacks. A record whose field count
    differs from its header fails the job.
    """
    rows = records(files, block_bytes).select("file_id", "record", fields(F.col("text"), separator).alias("fields"))
    headers = rows.where("record = 0").select("file_id", F.col("fields").alias("names"))
    data = rows.where("record > 0").join(broadcast_if_small(headers), "file_id")
    same = F.when(F.size("fields") == F.size("names"), F.col("fields")).otherwise(F.raise_error(F.concat(
        F.lit("field count differs from header in file "), F.col("file_id"), F.lit(" record "), F.col("record"))).cast("array<string>"))
    values = F.map_from_arrays("names", same)
    return data.select("file_id", F.col("record").cast("bigint").alias("record_number"),
                       *[F.nullif(F.try_element_at(values, F.lit(c)), F.lit("")).alias(c) for c in columns])
