"""From raw documents to token files: the stages of a training corpus, in order.

Each stage takes the session, the documents that the one before left, and the folder with
the other tables. ``run`` writes each stage's result and reads it back, so a stage never
repeats an earlier one's work. All stages but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm import leaks, mixing, neighbours, quality, tokens
from folio.llm.queries import END_ID, GOOD, table, tokenizer_file
from folio.session import cut, work_path

#: Documents are near-duplicates from this percentage of common word shingles on.
SIMILAR = 80


def free_name(docs: DataFrame) -> str:
    """A name longer than those of all columns, so none has it."""
    return "_".join(["_", *docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.train(docs, table(spark, sf_dir, "labels"))
    own = free_name(docs)  # for a score that the documents have already
    good = quality.scored(docs.withColumnRenamed("quality_score", own), model).where(F.col("quality_score") >= GOOD)
    return good.drop("quality_score").withColumnRenamed(own, "quality_score").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one of equal rows.

    Only the keys of dropped and repeated rows are joined to the texts."""
    groups = neighbours.near_duplicates(docs, SIMILAR).withColumn("own", F.when(F.col("n_shingles") == 0, F.col("text_hash")))
    row = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash")
    counted = groups.groupBy("component_id", "own", "doc_id", "text_hash").agg(F.count("*").alias("n"))
    first = counted.groupBy("component_id", "own").agg(F.min(row).alias("first"))
    same_group = counted.component_id.eqNullSafe(first.component_id) & counted.own.eqNullSafe(first.own)
    marked = counted.join(first, same_group).select("doc_id", "text_hash", "n", row.eqNullSafe(F.col("first")).alias("kept"))
    marked = cut(marked.where("n > 1 or not kept"))
    match = lambda keys: docs.doc_id.eqNullSafe(keys.doc_id) & F.xxhash64(docs.text).eqNullSafe(keys.text_hash)
    name = free_name(docs)
    once = docs.join(marked.where("kept"), match(marked), "left_semi").withColumn(name, F.xxhash64("text")).dropDuplicates(["doc_id", name]).drop(name)
    return docs.join(marked, match(marked), "left_anti").unionByName(once)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return leaks.without_leaks(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and sample documents so that each source gets its share of the corpus."""
    return mixing.repeated(mixing.mixed(docs)).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the corpus as token ids; returns where each document is in the files."""
    return tokens.token_index(tokens.write_token_blocks(docs, work_path(spark, "tokens"), tokenizer_file(), END_ID))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
