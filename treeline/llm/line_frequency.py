"""Quality rules from how often a line recurs across the documents of one host.

Menus, licence notes and other page furniture repeat across a site while its
prose does not. Lines are normalised and hashed, the documents holding each
line are counted per host, and lines above the limit are removed everywhere but
in the first document that has them. A document that keeps too few of its words
is rejected, as is one that fails the plain length and repetition rules.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treeline.llm.store import written

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50

BASE_SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, "
    "n_dup_lines bigint, n_repeat_words bigint"
)


def _repeated_words(words: list[bytes]) -> int:
    """Words inside 3-word windows that the text has twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    number: dict[tuple, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in windows), np.int64, len(windows))
    starts = np.flatnonzero(np.bincount(ids)[ids] > 1)
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[starts + shift] = True
    return int(inside.sum())


def _measure(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.encode().split()]
    spaces = sum(text.count(c) for c in " \t\n\x0b\x0c\r")
    return (
        len(words),
        len(text) - spaces,
        sum(text.count(c) for c in SYMBOLS),
        len(lines) - len(set(lines)),
        _repeated_words(words),
    )


def text_measures(docs: DataFrame) -> DataFrame:
    """Word, symbol, repeated-line and repeated-phrase counts per document.

    Words are runs of anything but ASCII white space; a null text has none.
    """

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = np.array([_measure(t) for t in batch["text"]], np.int64).reshape(-1, 5)
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"), "n_words": rows[:, 0], "word_chars": rows[:, 1],
                "n_symbols": rows[:, 2], "n_dup_lines": rows[:, 3], "n_repeat_words": rows[:, 4],
            })

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInPandas(measure, BASE_SCHEMA)


def line_key(line: Column) -> Column:
    """Hash of a line with case, digits and outer white space levelled."""
    return F.xxhash64(F.translate(F.lower(F.trim(line)), "123456789", "000000000"))


def recurring_lines(docs: DataFrame, min_docs: int = 20) -> DataFrame:
    """Per document, what to remove: doc_id, lines array<bigint>, n_removed_words bigint.

    A line goes when more than ``min_docs`` documents of its host have it,
    however large the host is; the first document (smallest doc_id) keeps it, so
    no text vanishes from the corpus. Its words count as often as the document
    repeats it. ``source`` names the host; rows without one form a host of their
    own. Rows without a doc_id count towards frequencies and lose no lines.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("source", F.lit("")).alias("host"), "text")
    keyed = F.transform(
        F.split("text", "\n"),
        lambda line: F.struct(
            line_key(line).alias("line"),
            F.size(F.filter(F.split(line, r"[\x20\x09-\x0D]+"), lambda w: w != "")).alias("n_words"),
        ),
    )
    frequent = (
        rows.select("doc_id", "host", F.explode(F.array_distinct(keyed)).alias("l"))
        .filter("l.n_words > 0")
        .groupBy("host", F.col("l.line").alias("line"))
        .agg(F.count(F.lit(1)).alias("n_docs"), F.min("doc_id").alias("first_doc"))
        .filter(F.col("n_docs") > min_docs)
        .select("host", "line", "first_doc")
    )
    # Rows that share a doc_id are counted apart.
    return (
        rows.withColumn("row", F.monotonically_increasing_id())
        .select("row", "doc_id", "host", F.explode(keyed).alias("l"))
        .select("row", "doc_id", "host", "l.line", "l.n_words")
        .filter("n_words > 0")
        .join(frequent, ["host", "line"])
        .filter(F.col("doc_id") > F.col("first_doc"))
        .groupBy("row", "doc_id")
        .agg(F.collect_set("line").alias("lines"), F.sum("n_words").alias("n_removed_words"))
        .groupBy("doc_id")
        .agg(F.array_distinct(F.flatten(F.collect_set("lines"))).alias("lines"), F.max("n_removed_words").alias("n_removed_words"))
    )


def judge(docs: DataFrame, min_docs: int = 20, keep_words: float = 0.3) -> DataFrame:
    """The verdict on every document, one row per input row.

    ``docs`` has doc_id, source and text; other columns are ignored. A document
    fails the plain rules with fewer than 50 words or when over half of them lie
    in repeated 3-word phrases. One that passes is kept unless removing
    recurring lines (see :func:`recurring_lines`) leaves less than
    ``keep_words`` of its words. Null and empty texts fail the plain rules.
    """
    return _verdicts(docs, recurring_lines(docs, min_docs), keep_words)


def _verdicts(docs: DataFrame, recurring: DataFrame, keep_words: float) -> DataFrame:
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        text_measures(docs)
        .join(recurring.select("doc_id", "n_removed_words"), "doc_id", "left")
        .withColumn("n_removed_words", F.coalesce("n_removed_words", F.lit(0)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("n_words") - F.col("n_removed_words") >= keep_words * F.col("n_words")))
    )


def clean(docs: DataFrame, min_docs: int = 20, keep_words: float = 0.3) -> DataFrame:
    """The kept documents with their recurring lines removed, columns as given.

    ``n_chars`` follows the new text where ``docs`` has that column. Rows
    without a doc_id are dropped: nothing can refer to them.
    """
    recurring = written(recurring_lines(docs, min_docs), "recurring-lines")
    good = _verdicts(docs, recurring, keep_words).filter("kept").select("doc_id").distinct()
    lines = recurring.select("doc_id", F.col("lines").alias("__lines"))
    left = F.array_join(
        F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("__lines", line_key(line))), "\n"
    )
    out = (
        docs.join(good, "doc_id", "left_semi")
        .join(lines, "doc_id", "left")
        .withColumn("text", F.when(F.col("__lines").isNull(), F.col("text")).otherwise(left))
    )
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)
