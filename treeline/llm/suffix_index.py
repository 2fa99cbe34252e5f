"""Finds long byte strings that earlier documents have, and removes them.

The index is a family of suffix arrays. A new batch of documents gets an array
of its own, which is scanned together with the existing ones in key order, so
that equal strings meet. Then arrays of equal size are merged, and a corpus of n
batches has about log n of them.

An array does not list every suffix. Of the suffixes that start in a window of
LENGTH bytes it keeps the one whose first SEED bytes hash lowest. Equal windows
keep the same one, so no match is lost with a fifteenth of the entries. An entry
stands for the run of windows that chose it. Runs that are equal throughout
match as a whole; where runs meet that only share the chosen suffix and the text
on one side of it, their windows are compared one by one. Strings are compared
by 64-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from treeline.llm.store import new_folder, written

LENGTH, SEED = 50, 22
# A window has at least this many bytes before or behind the suffix's first SEED.
SIDE = (LENGTH - SEED) // 2
# Bytes fingerprinted at a time, small enough for a processor's cache; longer
# texts are cut into pieces that overlap. Bytes whose runs a task compares.
SLICE_BYTES, SETTLED_BYTES = 250_000, 8_000_000
HELD_WINDOWS = 500_000
BASE = 0x9E3779B97F4A7C15 | 1
VALUES = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64)
ENTRIES = "anchor bigint, run bigint, doc_id bigint, start int, n int, known boolean"


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (BASE, pow(BASE, -1, 2**64)):
        table = np.full(size, base, np.uint64)
        table[0] = 1
        out.append(np.cumprod(table, dtype=np.uint64))
    return out[0], out[1]


class Fingerprints:
    """64-bit polynomial fingerprints of any substring of ``data``."""

    def __init__(self, data: np.ndarray):
        # Rounded up, so that a task computes the powers a few times at most.
        powers, self._inverse = _powers(max(4 * SLICE_BYTES, 1 << len(data).bit_length()))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(VALUES[data] * powers[: len(data)], out=self._sums[1:], dtype=np.uint64)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def every(self, length: int) -> np.ndarray:
        """The fingerprints of all substrings of one length, in order."""
        sums = self._sums
        return self._mixed((sums[length:] - sums[:-length]) * self._inverse[: len(sums) - length])

    @staticmethod
    def _mixed(found: np.ndarray) -> np.ndarray:
        found = (found ^ found >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return found ^ found >> np.uint64(32)


def _slices(batch: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Ids, places in their texts and bytes of pieces of the rows, a slice at a time.

    Pieces of one text overlap so that every window is in exactly one of them.
    """
    held, size = [], 0
    for doc_id, text in zip(batch["doc_id"], batch["text"]):
        raw = (text or "").encode()
        for at in range(0, len(raw) - LENGTH + 1, SLICE_BYTES):
            piece = raw[at : at + SLICE_BYTES + LENGTH - 1]
            held.append((doc_id, at, piece))
            size += len(piece)
            if size > SLICE_BYTES:
                yield _columns(held)
                held, size = [], 0
    if held:
        yield _columns(held)


def _columns(held: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    ids, places, pieces = zip(*held)
    return np.array(ids, np.int64), np.array(places, np.int64), list(pieces)


def _runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Each run of windows that choose one suffix: text, start in it, windows, anchor, fingerprint, sides."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    prints = Fingerprints(data)
    seeds = prints.every(SEED)
    # The hash above, the place below: of equal hashes the first counts.
    lowest = seeds >> np.uint64(24) << np.uint64(24) | np.arange(len(seeds), dtype=np.uint64)
    span, width = LENGTH - SEED + 1, 1
    while 2 * width <= span:
        lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
    if width < span:
        lowest = np.minimum(lowest[: len(lowest) - (span - width)], lowest[span - width :])
    ends = np.cumsum([len(t) for t in texts])
    begins = np.r_[0, ends[:-1]]
    # A run begins with each text and wherever the choice changes. Windows that
    # reach into the next text form runs of their own, which are left out.
    across = ends - LENGTH + 1
    changes = np.zeros(len(data) + 1, bool)
    changes[1 : len(lowest)] = lowest[1:] != lowest[:-1]
    changes[(across[:, None] + np.arange(LENGTH - 1)).ravel()] = False
    changes[begins] = changes[across] = True
    edges = np.flatnonzero(changes)
    text = np.searchsorted(begins, edges, "right") - 1
    inside = np.flatnonzero(edges < across[text])
    first, after, text = edges[inside], edges[inside + 1], text[inside]
    chosen = (lowest[first] & np.uint64(0xFFFFFF)).astype(np.int64)
    run = prints.of(first, after - 1 + LENGTH)
    return text, first - begins[text], after - first, seeds[chosen], run, _sides(prints, chosen, first, after - 1)


def _sides(prints: Fingerprints, chosen: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Two 16-bit marks of the SIDE bytes before and behind the suffix's first SEED.

    A mark is 0 if no window from ``first`` to ``last`` has those bytes. Two runs
    that share a window share a mark other than 0.
    """
    marks = np.zeros((2, len(chosen)), np.uint64)
    behind = chosen + SEED
    for mark, begin, has in ((marks[0], chosen - SIDE, first <= chosen - SIDE), (marks[1], behind, last + LENGTH >= behind + SIDE)):
        mark[has] = prints.of(begin[has], begin[has] + SIDE) >> np.uint64(49) << np.uint64(1) | np.uint64(1)
    return marks[0] << np.uint64(16) | marks[1]


def _settled(parts: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
    """Entries of the given runs, those that repeat an earlier document's marked as known."""
    doc, start, n, anchor, run, sides = map(np.concatenate, zip(*parts))
    order = np.lexsort((doc, run))
    head = np.r_[True, run[order][1:] != run[order][:-1]]
    earliest = np.empty(len(run), np.int64)
    earliest[order] = doc[order][np.flatnonzero(head)[np.cumsum(head) - 1]]
    known = doc > earliest
    # Neighbouring known runs become one row.
    follows = (doc[1:] == doc[:-1]) & (start[1:] == start[:-1] + n[:-1])
    rows = np.flatnonzero(~(known & np.r_[False, known[:-1] & follows]))
    return pd.DataFrame({
        "anchor": anchor[rows].view(np.int64), "run": (run >> np.uint64(32) << np.uint64(32) | sides)[rows].view(np.int64),
        "doc_id": doc[rows], "start": start[rows], "n": np.add.reduceat(n, rows), "known": known[rows],
    })


def suffix_entries(docs: DataFrame) -> DataFrame:
    """The batch's entries, with those known to repeat an earlier document marked.

    Runs that repeat within what a task holds at a time are settled there, so
    that a string in a third of all documents is not sent on from each. ``run``
    has half of the run's fingerprint above and the marks of its sides below.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for ids, places, pieces in _slices(batch):
                text, start, *rest = _runs(pieces)
                held.append((ids[text], places[text] + start, *rest))
                size += sum(map(len, pieces))
                if size > SETTLED_BYTES:
                    yield _settled(held)
                    held, size = [], 0
        if held:
            yield _settled(held)

    rows = docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInPandas(scan, ENTRIES)


def _comparable(runs: DataFrame) -> DataFrame:
    """The runs that may share a window with another document's: equal suffix, equal side."""
    marked = runs.withColumn("side", F.explode(F.array(
        F.col("run").bitwiseAND(0xFFFF), F.col("run").bitwiseAND(0xFFFF0000)
    ))).filter("side <> 0")
    shared = marked.groupBy("anchor", "side").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    return marked.join(shared.filter("low < high").select("anchor", "side"), ["anchor", "side"])


def _table(held: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
    return pd.DataFrame(dict(zip(("doc_id", "start", "window"), map(np.concatenate, zip(*held)))))


def _windows(prints_of: DataFrame) -> DataFrame:
    """Fingerprints of the single windows of listed runs: doc_id, start, window."""

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for doc_id, text, runs in zip(batch["doc_id"], batch["text"], batch["runs"]):
                prints = Fingerprints(np.frombuffer(text.encode(), np.uint8))
                starts = np.concatenate([np.arange(r["start"], r["start"] + r["n"]) for r in runs])
                held.append((np.full(len(starts), doc_id), starts, prints.of(starts, starts + LENGTH).view(np.int64)))
                size += len(starts)
                if size > HELD_WINDOWS:
                    yield _table(held)
                    held, size = [], 0
        if held:
            yield _table(held)

    return prints_of.select("doc_id", "text", "runs").mapInPandas(each, "doc_id bigint, start int, window bigint")


class SuffixIndex:
    """Suffix arrays of all batches so far, kept in the cluster's shared folder."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.levels: list[tuple[int, str]] = []  # (batches held, folder), largest first

    def repeated(self, batch: DataFrame, corpus: DataFrame) -> DataFrame:
        """Strings of the batch that documents with a smaller doc_id have.

        Returns doc_id, start and n: the n windows of LENGTH bytes from byte
        ``start`` on. ``corpus`` has the texts of the batch and of all before.
        """
        new = suffix_entries(batch).withColumn("new", F.lit(True))
        for _, folder in self.levels:
            new = new.union(self.spark.read.parquet(folder).withColumn("new", F.lit(False)))
        # One pass in key order over the new array and the old ones.
        merged = new.repartition("anchor").sortWithinPartitions("anchor", "run")
        same_anchor, same_run = Window.partitionBy("anchor"), Window.partitionBy("anchor", "run")
        met = (
            merged.withColumn("mixed", F.min("run").over(same_anchor) != F.max("run").over(same_anchor))
            .withColumn("covered", F.col("known") | (F.min("doc_id").over(same_run) < F.col("doc_id")))
            .filter("(covered AND new) OR (mixed AND NOT covered)")
        )
        met = written(met.select("anchor", "run", "doc_id", "start", "n", "covered", "new"), "met")
        unclear = _comparable(met.filter("NOT covered")).groupBy("doc_id").agg(
            F.collect_set(F.struct("start", "n")).alias("runs"), F.max("new").alias("new")
        )
        texts = corpus.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").filter("text IS NOT NULL")
        windows = _windows(texts.join(unclear, "doc_id"))
        earliest = Window.partitionBy("window")
        single = windows.withColumn("first", F.min("doc_id").over(earliest)).filter("first < doc_id")
        single = written(single.select("doc_id", "start"), "single")
        return met.filter("covered").select("doc_id", "start", "n").union(single.select("doc_id", "start", F.lit(1)))

    def add(self, batch: DataFrame) -> None:
        """Files the batch's array and merges arrays of equal size."""
        size, entries = 1, suffix_entries(batch).filter("NOT known")
        while self.levels and self.levels[-1][0] == size:
            entries = entries.union(self.spark.read.parquet(self.levels.pop()[1]))
            size *= 2
        folder = new_folder(self.spark, "suffixes")
        # Of equal runs the earliest document's is enough to answer for all.
        least = F.min(F.struct("doc_id", "start", "n")).alias("e")
        (
            entries.repartition("anchor").groupBy("anchor", "run").agg(least)
            .select("anchor", "run", "e.*", F.lit(False).alias("known")).sortWithinPartitions("anchor", "run").write.parquet(folder)
        )
        self.levels.append((size, folder))


REMOVED = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"


def without_repeats(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the bytes that are kept, one row per input row."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, runs in zip(batch["doc_id"].astype("Int64"), batch["text"], batch["runs"]):
                raw = (text or "").encode()
                if runs is None or not len(runs):
                    rows.append((doc_id, len(raw), 0, 0, raw))
                    continue
                edge = np.zeros(len(raw) + 1, np.int64)
                for r in runs:
                    edge[r["start"]] += 1
                    edge[r["start"] + r["n"] - 1 + LENGTH] -= 1
                gone = np.cumsum(edge[:-1]) > 0
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((doc_id, len(raw), int(gone.sum()), spans, np.frombuffer(raw, np.uint8)[~gone].tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"doc_id": "Int64"})

    runs = repeats.groupBy("doc_id").agg(F.collect_set(F.struct("start", "n")).alias("runs"))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.join(runs, "doc_id", "left").select("doc_id", "text", "runs").mapInPandas(cut, REMOVED)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the strings of LENGTH bytes that earlier ones have.

    "Earlier" means a smaller doc_id; strings are judged on the texts as given.
    The whole table is one batch. Null and short texts stay, as do rows without
    a doc_id. Rows that share a doc_id should be equal: each loses what any does.
    """
    return without_repeats(docs, SuffixIndex(docs.sparkSession).repeated(docs, docs))
