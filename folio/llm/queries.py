"""The operators of this package applied to whole tables, with production settings.

Each function takes the session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm import divergence, exact_copies, language_model, leaks, mixing, neighbours, passages, pii, quality, secret_scan, tokens, vectors
from folio.session import work_path

#: The end id that is written after each document.
END_ID = 2
#: Documents with a quality score under this are rejected.
GOOD = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150% of all words takes of each document."""
    rows = mixing.mixed(table(spark, folder, "documents").select("doc_id", "text", "source"))
    own = lambda name: F.col(mixing.OWN + name)
    taken = own("whole") * own("size") + own("extra")
    return rows.select("doc_id", own("size").alias("size"), own("source_size").alias("source_size"), own("target").alias("target"), taken.cast("long").alias("taken"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, written to files and read back: place, number and checksum."""
    blocks = tokens.write_token_blocks(table(spark, folder, "documents"), work_path(spark, "tokens"), tokenizer_file(), END_ID)
    return tokens.token_index(blocks)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return pii.personal_data(table(spark, folder, "documents"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, and all spans."""
    rows = secret_scan.secrets(table(spark, folder, "documents"))
    known = F.filter("found", lambda s: s["kind"] < 3)
    counts = [secret_scan.count_of(F.col("found"), n).alias(f"n_{kind}") for n, kind in enumerate(secret_scan.KINDS)]
    return rows.select("doc_id", *counts, F.sha2(secret_scan.joined(known), 256).alias("base_sha256"), secret_scan.joined(F.col("found")).alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that remain of every document without passages of 35 words that occur elsewhere."""
    rows = passages.without_repeats(table(spark, folder, "documents"), size=35)
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by near-equal word shingles, and the one that is kept of each."""
    return neighbours.near_duplicates(table(spark, folder, "documents")).drop("text_hash")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones outside the held-out fifth."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    rows = quality.scored(docs, quality.train(docs, table(spark, folder, "labels")))
    good = (F.col("quality_score") >= GOOD).cast("int")
    return rows.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"), good.alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of each twentieth one."""
    return vectors.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, count=20)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents contain benchmark items, up to some edits."""
    return leaks.leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of four fifths of them."""
    return language_model.scores(table(spark, folder, "documents"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the words of each source are from those of the other sources of its language."""
    return divergence.source_divergence(table(spark, folder, "documents"))


def copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, up to white space, and the one that is kept of each."""
    return exact_copies.exact_copies(table(spark, folder, "documents"))
