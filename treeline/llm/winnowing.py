"""Finds benchmark passages inside training documents by winnowing.

Every run of K words is hashed, and of the hashes in each sliding window only
the smallest is kept as a fingerprint. Two texts that share a passage as long as
a window share its fingerprint, so joining fingerprints misses no passage. The
hits are then extended to the exact words that the passages cover.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treeline.operators.sizing import broadcast_if_small

# Words in a passage that counts, and in a hashed run.
PASSAGE, K = 13, 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Runs of ASCII letters and digits and any other characters, A-Z lower-cased.

    A null text gives null.
    """
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _once(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed a single time per row."""
    return F.transform(F.array(value), then)[0]


def _runs(words: Column, length: int) -> Column:
    """Hashes of all runs of ``length`` words, in order."""
    return F.when(
        F.size(words) >= length,
        F.transform(F.sequence(F.lit(1), F.size(words) - (length - 1)), lambda i: F.xxhash64(F.slice(words, i, length))),
    ).otherwise(F.array().cast("array<bigint>"))


def _winnowed(hashes: Column) -> Column:
    """The smallest hash of every window of PASSAGE - K + 1 runs."""
    window = PASSAGE - K + 1
    return F.when(
        F.size(hashes) >= window,
        F.transform(F.sequence(F.lit(1), F.size(hashes) - (window - 1)), lambda i: F.array_min(F.slice(hashes, i, window))),
    ).otherwise(F.array().cast("array<bigint>"))


def fingerprints(words: Column, short: list[int]) -> Column:
    """Distinct fingerprints; ``short`` adds all runs of these lengths."""
    kept = _once(_runs(words, K), _winnowed)
    return F.array_distinct(F.concat(kept, *[_runs(words, n) for n in short]))


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents holding a passage of an item: doc_id, n_hit, item_ids.

    A passage is 13 consecutive words of an item's text, or all of a shorter
    one. ``n_hit`` counts the document's words inside any passage. Rows without
    a doc_id are left out, and rows that share one are taken together; passages
    of items without an item_id count as hits but name no item.
    """
    bench = items.select("item_id", F.transform(F.array(words_of(F.col("text"))), lambda w: w)[0].alias("words"))
    bench = bench.filter(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(PASSAGE)))
    lengths = sorted(r.length for r in bench.select("length").distinct().collect())  # 13 values at most
    short = [n for n in lengths if n < PASSAGE]

    def tagged(n: int) -> Column:
        return F.when(F.col("length") == n, _runs(F.col("words"), n)).otherwise(F.array().cast("array<bigint>"))

    passages = broadcast_if_small(
        bench.select("item_id", F.explode(F.array_distinct(F.concat(F.array().cast("array<bigint>"), *map(tagged, lengths)))).alias("passage"))
        .groupBy("passage").agg(F.collect_set("item_id").alias("items"))
    )
    marks = F.when(F.col("length") == PASSAGE, fingerprints(F.col("words"), [])).otherwise(
        F.concat(F.array().cast("array<bigint>"), *map(tagged, short))
    )
    marks = broadcast_if_small(bench.select(F.explode(marks).alias("mark")).distinct())

    texts = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    suspects = (
        texts.select("doc_id", _once(words_of(F.col("text")), lambda w: fingerprints(w, short)).alias("marks"))
        .select("doc_id", F.explode("marks").alias("mark"))
        .join(marks, "mark", "left_semi")
        .select("doc_id").distinct()
    )

    def placed(words: Column) -> Column:
        """Every run that could be a passage, with its place."""
        return F.concat(F.array().cast("array<struct<start:int,end:int,passage:bigint>>"), *[
            F.transform(_runs(words, n), lambda h, i: F.struct(i.alias("start"), (i + n).alias("end"), h.alias("passage")))
            for n in lengths
        ])

    hits = (
        texts.join(suspects, "doc_id", "left_semi")
        .select("doc_id", F.explode(_once(words_of(F.col("text")), placed)).alias("p"))
        .select("doc_id", "p.*")
        .join(passages, "passage")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
             F.array_distinct(F.flatten(F.collect_set("items"))).alias("item_ids"))
    )
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n")),
        lambda a, s: F.struct(
            F.greatest(a["upto"], s["end"]).alias("upto"),
            (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["upto"], s["start"]))).alias("n"),
        ),
        lambda a: a["n"].cast("bigint"),
    )
    return hits.select("doc_id", covered.alias("n_hit"), "item_ids")


def judge(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every document's words, hits, items and verdict, one row per input row.

    A document is contaminated if passages cover a twentieth of its words or
    more. Null and empty texts have no words and are clean.
    """
    names = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    n_words = F.coalesce(F.size(F.when(F.col("text").isNotNull(), words_of(F.col("text")))), F.lit(0))
    return (
        docs.select("doc_id", F.greatest(n_words, F.lit(0)).cast("bigint").alias("n_words"))
        .join(find_passages(docs, items), "doc_id", "left")
        .select(
            "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce(F.size(F.when(F.col("item_ids").isNotNull(), F.col("item_ids"))), F.lit(0)).cast("bigint").alias("n_items"),
            F.sha2(F.coalesce(F.array_join(names, ","), F.lit("")).cast("binary"), 256).alias("items_sha256"),
        )
        .withColumn("n_items", F.greatest("n_items", F.lit(0)))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
    )


def clean(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that are not contaminated, columns as given.

    Rows without a doc_id cannot be judged and are dropped.
    """
    bad = judge(docs, items).filter("contaminated").select("doc_id").distinct()
    return docs.filter("doc_id IS NOT NULL").join(bad, "doc_id", "left_anti").select(*docs.columns)
