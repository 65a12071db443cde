"""Corpus jobs over a folder of tables: documents, benchmark, embeddings.

Each takes (spark, folder), applies one operator with its production parameters to the whole
table and returns its result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.llm import (
    collocations, contamination, languages, near_duplicates, packing, repeated_passages, secret_scan, sharding, tokens, vector_search,
)
from claimsmith.llm import language_model as lm

SHARDS = 8
TOKENIZER = "byte_bpe_50k.json"


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from learning: one in ``parts`` by a hash of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == part


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies each document belongs to and whether it is the one to keep."""
    return near_duplicates.near_duplicates(documents(spark, folder), percent=85)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document, learned from the two thirds not held out."""
    out = languages.identify(documents(spark, folder), ~held_out(3, 1))
    return out.select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score", "ambiguous")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in randomly shuffled shards of equally many documents."""
    out = sharding.shuffled_shards(documents(spark, folder), SHARDS)
    text = F.coalesce("text", F.lit(""))
    return out.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                      F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of earlier ones, and a digest of what is left."""
    out = repeated_passages.without_repeats(documents(spark, folder), separator=" ")
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark questions, also with other numbers, names and units."""
    return contamination.leaks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return vector_search.nearest(vectors, F.col("vec_id") % 20 == 0, k=20)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of each document, learned from the six sevenths not held out."""
    out = lm.scored(documents(spark, folder), ~held_out(7, 2))
    return out.select("doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document and whether it is over 512 tokens."""
    return tokens.token_counts(documents(spark, folder), tokenizer_path(), limit=512)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.packed(documents(spark, folder), tokenizer_path())


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, and how many of the three base kinds."""
    out = secret_scan.secrets(documents(spark, folder))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    base = ("assign", "access", "hex")
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return out.select("doc_id", *counts, F.sha2(listed(of(*base)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most strongly tied phrases of two or three words in each language."""
    return collocations.collocations(documents(spark, folder), longest=3, least=10, inside_percent=50, most=2000)
