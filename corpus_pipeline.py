"""Cleaning of a text corpus for training, from raw documents to token ids.

Five stages run in order, each over all that the one before it kept. A stage
takes ``(spark, docs, sf_dir)``; its result is written as Parquet and read
again as the next stage's ``docs``, so a lost executor costs one stage's tasks
at most. ``sf_dir`` holds the tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.llm import decontaminate, line_dedup, simhash, toxicity, word_bpe
from statline.session import new_work_root
from statline.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold, by a model learned from ``labels``."""
    model = toxicity.learn(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.keep_clean(spark, docs, model)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; ``n_chars`` follows the text."""
    name = "_lines_cut"
    while name in docs.columns:
        name += "_"
    cut = line_dedup.remove_repeats(docs, name)
    length = F.when(F.col(name) > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(*[F.col(f"`{c}`") for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, their number and the text that they decode to."""
    return word_bpe.encoded(docs, word_bpe.default_tokenizer()).select(
        "doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids", "decoded"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run every stage over ``documents``; returns the last one's rows."""
    root = new_work_root(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
