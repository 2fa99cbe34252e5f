"""Turns a table of raw documents into packed training sequences.

The stages run in the order of STAGES. Each takes what the one before kept and
returns documents with the same columns; the last returns the packed pieces.
Between stages the documents are written to the cluster's shared folder, so a
lost executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treeline.llm import best_two_fit, line_frequency, min_max_hash, surrogates, winnowing
from treeline.llm.queries import surrogate_key
from treeline.llm.store import written
from treeline.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops short, repetitive and depleted documents, and recurring lines from the rest."""
    return line_frequency.clean(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return min_max_hash.clean(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold too much of the benchmark table's texts."""
    return winnowing.clean(docs, read_table(spark, data_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Puts surrogates in the place of personal data."""
    return surrogates.replace(docs, surrogate_key(spark)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenises the documents and packs them into sequences of 2048 tokens."""
    return best_two_fit.pack_documents(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
