"""Turns a table of documents into packed training sequences.

Each stage takes the documents that the one before it kept, and is written to
the shared work folder before the next begins, so that a lost executor never
costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmtally.llm import decontamination, packing, repeats, simhash, toxicity
from filmtally.llm.files import written
from filmtally.llm.tokens import tokenizer_file


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the clause grammar, fitted to the labels, finds toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return toxicity.without_toxic(docs, toxicity.fit_to_labels(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group with close SimHash fingerprints."""
    return simhash.without_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts out strings of 50 bytes and more that an earlier document holds."""
    return repeats.without_repeats(docs)


def drop_test_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark, small edits included."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), shortest=1)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences of up to 4096, ready for training."""
    return packing.training_sequences(docs, tokenizer_file(), end_id=1)


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_test_items),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents and returns the training sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
