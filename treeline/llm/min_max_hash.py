"""Near-duplicate documents by min-max hashing.

A document is the set of its word shingles. Under each hash function both the
smallest and the largest value are kept, so a signature needs half as many
functions as values, and since the two are drawn without replacement its
estimates vary less. Signatures are cut into bands; documents that agree on a
band are candidates, and a candidate pair counts only if its full sets are
similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest, xxh128_digest

from treeline.llm.components import components
from treeline.llm.store import written

# A band is the minima and maxima of three functions. Of pairs as similar as
# 0.8, one in ten million shares none of 52 bands: (1 - 0.8 ** 6) ** 52.
FUNCTIONS_PER_BAND, BANDS = 3, 52
ODD = np.random.default_rng(7).integers(0, 2**63, FUNCTIONS_PER_BAND * BANDS, np.uint64) * np.uint64(2) + np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)

# 64-bit words of the parity map that bounds how much two sets differ.
PARITY_WORDS = 16

SKETCH = "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>, parity array<bigint>"


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all ``width``-word runs, A-Z lower-cased.

    A shorter text is one run; a text without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashed = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        runs = (runs ^ hashed[i : i + len(runs)]) * MIX
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def _bands(grams: np.ndarray) -> np.ndarray:
    low, high = np.full(len(ODD), 2**64 - 1, np.uint64), np.zeros(len(ODD), np.uint64)
    for at in range(0, len(grams), 4096):
        values = ODD[:, None] * grams[None, at : at + 4096]
        low, high = np.minimum(low, values.min(1)), np.maximum(high, values.max(1))
    bands = np.arange(BANDS, dtype=np.uint64)
    for one in (*low.reshape(BANDS, -1).T, *high.reshape(BANDS, -1).T):
        bands = (bands ^ one) * MIX
        bands ^= bands >> np.uint64(31)
    return bands.view(np.int64)


def _parity(grams: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls on each bit.

    Shared shingles cancel out, so two sets differ in at least as many shingles
    as their maps do in bits.
    """
    bits = 64 * PARITY_WORDS
    odd = np.bincount((grams % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _may_be_similar(percent: int) -> Column:
    """False only for pairs whose sizes n, m or maps p, q rule out the similarity."""
    differing = sum((F.bit_count(F.col(f"p{i}").bitwiseXOR(F.col(f"q{i}"))) for i in range(PARITY_WORDS)), F.lit(0))
    # With d differing shingles the similarity is (n + m - d) / (n + m + d).
    return (100 * F.least("n", "m") >= percent * F.greatest("n", "m")) & (
        (100 + percent) * differing <= (100 - percent) * (F.col("n") + F.col("m"))
    )


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, a key of the whole set, the hashed bands and the parity map."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                grams = shingles(text, width)
                rows.append((len(grams), xxh128_digest(grams.tobytes()), _bands(grams) if len(grams) else [], _parity(grams)))
            out = pd.DataFrame(rows, columns=["n_shingles", "set_key", "bands", "parity"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy())
            yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInPandas(sketch, SKETCH)


def _similar(width: int, percent: int):
    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        known: dict[str, np.ndarray] = {}
        out = []
        for a, b in zip(left, right):
            if b not in known:
                known.clear()
                known[b] = shingles(b, width)
            x, y = shingles(a, width), known[b]
            common = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * common >= percent * (len(x) + len(y) - common))
        return pd.Series(out, dtype=bool)

    return similar


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar."""
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("left"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("right"))
    near = pairs.join(left, "a").join(right, "b").filter(_similar(width, percent)("left", "right"))
    return written(near.select("a", "b"), "links")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row.

    Documents are linked if their sets of ``width``-word shingles have at least
    ``percent`` % of their union in common. ``component_id`` is the smallest
    doc_id reachable over links and ``kept`` marks the document that has it.
    Null texts and texts without words are linked with nothing. Repeated rows of
    one doc_id get the same answer; a row without a doc_id has no component and
    is not kept.
    """
    known = written(sketches(docs, width), "sketches")
    # Equal sets are one class, however many copies there are.
    classes = written(
        known.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key")
        .agg(F.min("doc_id").alias("a"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"), F.first("parity").alias("parity")), "classes"
    )
    banded = classes.select("a", "n", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("size")).filter("size > 1")
    buckets = written(banded.join(shared, "band").select("band", "a", "n", "b"), "buckets")
    texts = docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    texts = texts.join(buckets.select(F.col("a").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])

    # First each class against the one it meets most often as the smallest of a
    # bucket; that joins nearly all there is to join with one comparison each.
    best = (
        buckets.filter("a <> b").groupBy("a", "b").count()
        .groupBy("a").agg(F.max_by("b", F.struct("count", -F.col("b"))).alias("b"))
    )
    links = _confirmed(best, texts, width, percent)
    # Then every pair of a bucket that is still apart and that its sketches don't rule out.
    named = components(links)
    placed = written(
        buckets.join(named, F.col("a") == F.col("node"), "left")
        .select("band", "a", "n", F.coalesce("component", "a").alias("c")), "placed"
    )
    mixed = placed.groupBy("band").agg(F.min("c").alias("low"), F.max("c").alias("high")).filter("low < high").select("band")
    maps = classes.select("a", *[F.col("parity")[i].alias(f"p{i}") for i in range(PARITY_WORDS)])
    apart = written(placed.join(mixed, "band").join(maps, "a"), "apart")
    other = apart.select(
        "band", F.col("a").alias("b"), F.col("n").alias("m"), F.col("c").alias("d"),
        *[F.col(f"p{i}").alias(f"q{i}") for i in range(PARITY_WORDS)],
    )
    rest = (
        apart.join(other, "band").filter((F.col("c") > F.col("d")) & _may_be_similar(percent))
        .select("a", "b").distinct().join(best, ["a", "b"], "left_anti")
    )
    links = links.union(_confirmed(rest, texts, width, percent))
    named = components(links)
    reps = classes.join(named, F.col("a") == F.col("node"), "left").select("set_key", F.coalesce("component", "a").alias("c"))
    component: Column = F.coalesce("c", "doc_id")
    return (
        known.select("doc_id", "n_shingles", "set_key").join(reps, "set_key", "left")
        .select(
            "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
            F.coalesce(component == F.col("doc_id"), F.lit(False)).alias("kept"),
        )
    )


def clean(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, columns as given.

    Rows without a doc_id are dropped, and of rows that share one a single one
    stays.
    """
    kept = near_duplicates(docs, width, percent).filter("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])
