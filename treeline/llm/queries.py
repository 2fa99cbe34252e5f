"""Corpus preparation over a folder of tables, one function of (spark, data_dir) each.

Every function runs its operator over the whole table and returns one row per
document, page, piece or conversation, with checksums in place of bulky output.
"""

from __future__ import annotations

from hashlib import sha256
from secrets import token_hex

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.llm import (
    best_two_fit, chat_windows, context_tree, hard_negatives, importance_resampling, line_blocks, line_frequency,
    link_trust, min_max_hash, suffix_index, surrogates, token_records, winnowing,
)
from treeline.sources.tables import read_table


def line_frequency_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    return line_frequency.judge(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return best_two_fit.pack_documents(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return line_blocks.extract(read_table(spark, data_dir, "pages"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What training reads back from formatted conversations, as lengths and digests."""

    @F.pandas_udf(
        "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
    def digest(conversations: pd.Series) -> pd.DataFrame:
        rows = []
        for windows in conversations:
            turns, targets = chat_windows.read_turns(windows), chat_windows.read_targets(windows)
            said = "".join(f"{role}\n{text}\n" for role, text in turns)
            rows.append((
                len(turns), sha256(said.encode()).hexdigest(), len(targets),
                sha256(targets.encode()).hexdigest(), sum(len(w["text"]) for w in windows),
            ))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    formatted = chat_windows.format_conversations(turns)
    return formatted.select("conv_id", digest("windows").alias("d")).select("conv_id", "d.*")


def record_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from the record files."""
    files = token_records.export(read_table(spark, data_dir, "documents"))
    return token_records.read_records(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, from which items."""
    return winnowing.judge(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def surrogate_key(spark: SparkSession) -> str:
    """The secret that surrogates derive from, a setting of the session.

    Without the setting it is drawn anew and kept nowhere, so that nobody can derive
    the surrogates again, a later run included.
    """
    return spark.conf.get("spark.treeline.surrogateKey", None) or token_hex(32)


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    return surrogates.replace(read_table(spark, data_dir, "documents"), surrogate_key(spark))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates, by 4-word shingles, that every document is in."""
    return min_max_hash.near_duplicates(read_table(spark, data_dir, "documents"), width=4)


def context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a byte model and under word counts.

    Both learn from the documents that are not held out, six sevenths of them.
    """
    return context_tree.score_documents(read_table(spark, data_dir, "documents"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier ones."""
    left = suffix_index.remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


# Hosts and paths whose pages are wanted or not: (host, path, allowed).
URL_RULES = [
    ("org", "/", True), ("example.org", "/es/", False), ("example.org", "/en/1", False),
    ("com", "/fr/", True), ("com", "/de/", False),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep every web page, by URL rules and by the links of its host."""
    rules = spark.createDataFrame(URL_RULES, link_trust.RULES)
    return link_trust.judge(read_table(spark, data_dir, "pages"), rules)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark's texts."""
    return importance_resampling.resample(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector, against all vectors.

    Every seventh vector gets the label after its own, as noise that mining must bear.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, data_dir, "embeddings").withColumn("label", label)
    return hard_negatives.mine(vectors, F.col("vec_id") % 50 == 0)
