"""Raw documents to packed training sequences, one stage after the other.

``run`` writes each stage's result as Parquet in the cluster's shared folder and reads it again
for the next, so a lost executor or a stopped run costs one stage at most. All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.llm.contamination import leaks
from claimsmith.llm.jobs import documents, tokenizer_path
from claimsmith.llm.languages import UNKNOWN, has_letter, identify
from claimsmith.llm.near_duplicates import near_duplicates
from claimsmith.llm.packing import packed
from claimsmith.llm.repeated_passages import without_repeats
from claimsmith.llm.storage import stored
from claimsmith.operators.joins import broadcast_if_small

#: Documents this similar count as copies of each other.
COPY_PERCENT = 80


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id isn't listed; the text moves only if the list is long."""
    return docs.join(broadcast_if_small(stored(rejected.select("doc_id").distinct(), "rejected")), "doc_id", "left_anti").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language: without text or without a letter.

    Without a labelled document no language can be learned, and all documents with letters stay.
    """
    spoken = has_letter(F.col("text"))
    if docs.where(F.col("lang").isNotNull() & spoken).isEmpty():
        return docs.where(spoken)
    return _without(docs, identify(docs, F.col("lang").isNotNull()).where(F.col("lang_pred") == UNKNOWN))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return _without(docs, near_duplicates(docs, percent=COPY_PERCENT).where(~F.col("kept")))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; a document of which nothing is left goes."""
    cut = without_repeats(docs).where("n_removed > 0").select("doc_id", F.col("kept_text").alias("text"), (F.col("n_removed") == F.col("n_words")).alias("emptied"))
    changed = stored(cut, "shortened")
    ids = broadcast_if_small(changed.select("doc_id"))
    whole = docs.join(ids, "doc_id", "left_anti").select(*docs.columns)
    left = changed.where("not emptied").select("doc_id", "text", F.length("text").cast("long").alias("n_chars"))
    return whole.unionByName(docs.join(ids, "doc_id", "left_semi").drop("text", "n_chars").join(left, "doc_id").select(*docs.columns))


def without_benchmark_questions(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold questions of the benchmark."""
    return _without(docs, leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def in_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packed(docs, tokenizer_path())


STAGES = [
    ("language", known_language),
    ("near copies", one_of_near_copies),
    ("repeated passages", without_repeated_passages),
    ("benchmark questions", without_benchmark_questions),
    ("packing", in_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
