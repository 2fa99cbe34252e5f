"""Draws the documents that look most like a target text collection.

Every run of a few consecutive words is a feature, hashed into a bucket. A bucket
gains weight where the target uses it more often than the corpus does, and a
document's weight is its mean gain. Random noise on the weights makes the highest
ones a sample without replacement in proportion to the weights, instead of the
same few texts again and again.

Words are found by the tokenizers library: a split by a pattern, which needs no
trained vocabulary and gives each word with its offsets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import floor, log
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from treeline.llm.store import written
from treeline.operators.registry import ordered_position

# ASCII letters and digits, and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
# Characters of a text that are split into words at a time.
SLICE_CHARS = 1_000_000


@lru_cache(maxsize=1)
def _splitter() -> pre_tokenizers.PreTokenizer:
    return pre_tokenizers.Split(Regex(WORD), "removed", invert=True)


def _slices(text: str) -> Iterator[str]:
    """A text in slices that end between words, or at its end."""
    start = 0
    while len(text) - start > SLICE_CHARS:
        end = start + SLICE_CHARS
        while end < len(text) and (not text[end].isascii() or text[end].isalnum()):
            end += 1
        yield text[start:end]
        start = end
    yield text[start:]


def hashed_features(text: str | None, words: int, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the bucket of every run of 1 to ``words`` of them.

    A bucket is the CRC-32 of the feature's UTF-8 bytes modulo ``buckets``.
    """
    n_words, before, found = 0, [], []
    for part in _slices((text or "").translate(LOWER)):
        new = [part[start:end] for _, (start, end) in _splitter().pre_tokenize_str(part)]
        n_words += len(new)
        runs = new
        if words > 1:
            # A window is a pair of offsets in the words joined by single spaces.
            joined = before + new
            line, ends = " ".join(joined), np.cumsum([len(word) + 1 for word in joined]).tolist()
            starts = [0, *ends]
            runs = [
                line[starts[i] : ends[i + width - 1] - 1]
                for width in range(1, words + 1)
                for i in range(max(0, len(before) - width + 1), len(joined) - width + 1)
            ]
            before = joined[1 - words :]
        found.append(np.array([crc32(run.encode()) % buckets for run in runs], "<u4"))
    return n_words, np.concatenate(found)


def features(docs: DataFrame, words: int = 1, buckets: int = 10_000) -> DataFrame:
    """doc_id, n_words, n_features and the features' buckets as 32-bit numbers in a binary value."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                n_words, found = hashed_features(text, words, buckets)
                rows.append((n_words, len(found), found.tobytes()))
            out = pd.DataFrame(rows, columns=["n_words", "n_features", "buckets"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64"))
            yield out

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInPandas(hashed, "doc_id bigint, n_words bigint, n_features bigint, buckets binary")


def histogram(hashed: DataFrame, buckets: int = 10_000) -> np.ndarray:
    """How many features of a table from :func:`features` fall in each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["buckets"]), "<u4"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    counts = np.zeros(buckets, np.int64)
    partial = hashed.select("buckets").mapInPandas(count, "bucket bigint, n bigint")
    for bucket, n in partial.groupBy("bucket").agg(F.sum("n")).collect():  # at most ``buckets`` rows
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, target to corpus, rounded down."""
    n, total, wanted = len(corpus), int(corpus.sum()), int(target.sum())
    ratio = (target + 1) * float(total + n) / ((corpus + 1) * float(wanted + n))
    return np.array([floor(1000 * log(r)) for r in ratio.tolist()], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, words: int = 1,
             buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draws ``percent`` of the documents with ``min_words`` words or more, the likest to ``target`` first.

    ``docs`` has doc_id and text, ``target`` has text. Returns doc_id, n_features,
    weight, score and rank for every document; rank is null for those not drawn.
    A document's noise depends on its doc_id and ``seed`` alone, so a draw can be
    repeated. Null and empty texts have no features and weight 0. Rows without a
    doc_id share one noise; equal rows are drawn one by one.
    """
    hashed = written(features(docs, words, buckets), "features")
    wanted = features(target.select(F.lit(0).alias("doc_id"), "text"), words, buckets)
    gain = gains(histogram(hashed, buckets), histogram(wanted, buckets))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            total = [int(gain[np.frombuffer(found, "<u4")].sum()) for found in batch["buckets"]]
            batch["weight"] = [t // n if n else 0 for t, n in zip(total, batch["n_features"])]
            yield batch[["doc_id", "n_words", "n_features", "weight"]].astype({"doc_id": "Int64"})

    weighed = hashed.mapInPandas(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    eligible = F.col("n_words") >= min_words
    scored = weighed.withColumn("score", F.col("weight") + noise).withColumn("__eligible", eligible)
    # Eligible documents come first, so their place in the order is their rank.
    placed = ordered_position(scored, [F.col("__eligible").desc(), F.col("score").desc(), F.col("doc_id")], "rank")
    drawn = hashed.filter(eligible).count() * percent // 100
    rank = F.when(F.col("__eligible") & (F.col("rank") <= drawn), F.col("rank")).cast("bigint")
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
