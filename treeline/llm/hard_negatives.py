"""Mines hard negatives: for an anchor and a positive, the best rows of other labels
whose score lies in a window below the positive's.

Every anchor is scored against every row. The pairs form a grid of anchor stripes
and row stripes; a task takes a cell of it, holds the anchors, reads the rows past
them and multiplies tile by tile with Strassen's method in 64-bit integers. It
keeps only the best few rows for each anchor and window, and what the cells keep
is merged per anchor. A first pass finds the positives, a second one the negatives
in the windows that the positives' scores open.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treeline.llm.store import written

# Anchors that a task holds, and pairs that it scores, at most on average.
STRIPE_ANCHORS = 32_768
CELL_PAIRS = 1 << 35
# Rows that make a stripe worth a task of its own.
LEAST_ROWS = 2_048
MOST_PARTITIONS = 20_000
# Rows and columns of one multiplication; the side at which Strassen's recursion ends.
TILE = (1_024, 4_096)
LEAF = 32

LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
KEPT = "anchor_id bigint, window int, other_id bigint, score bigint"


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of two int64 matrices by Strassen's seven products.

    Odd sides are padded with zeros. Blocks with a side of ``LEAF`` or less are
    multiplied directly: in doubles where every sum is known to stay below
    2**53 and so is exact, else in integers.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        bound = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * k
        return (a.astype(float) @ b.astype(float)).astype(np.int64) if bound < 1 << 53 else a @ b
    if m % 2 or k % 2 or n % 2:
        return product(np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2))))[:m, :n]
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    p1 = product(a11 + a22, b11 + b22)
    p2 = product(a21 + a22, b11)
    p3 = product(a11, b12 - b22)
    p4 = product(a22, b21 - b11)
    p5 = product(a11 + a12, b22)
    p6 = product(a21 - a11, b11 + b12)
    p7 = product(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])


def _filled(lists: pa.ListArray, fill: int) -> np.ndarray:
    """Lists of numbers as a matrix; ``fill`` follows shorter ones."""
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    out = np.full((len(lengths), lengths.max(initial=0)), fill, values.dtype)
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


def _integers(vectors: pa.ListArray, scale: int) -> np.ndarray:
    return np.floor(scale * _filled(vectors, 0).astype(float)).astype(np.int64)


class _Best:
    """The best ``k`` rows met so far for each anchor of a stripe and each of its windows.

    Rows must come in ascending order of their ids: of equal scores the smaller
    id wins, so a later row has to beat the last one kept.
    """

    def __init__(self, anchors: pa.Table, k: int, same_label: bool, scale: int):
        one = anchors.combine_chunks()
        column = {name: one[name].combine_chunks() for name in one.column_names}
        self.ids, self.labels = column["vec_id"].to_numpy(), column["label"].to_numpy()
        self.vectors = _integers(column["embedding"], scale)
        # One row per window; an anchor with fewer windows gets empty ones.
        self.low, self.high = _filled(column["low"], HIGHEST).T, _filled(column["high"], LOWEST).T
        self.scores = np.full((*self.low.shape, k), LOWEST)
        self.others = np.zeros((*self.low.shape, k), np.int64)
        self.same_label, self.scale = same_label, scale

    def offer(self, rows: pa.RecordBatch) -> None:
        vectors = _integers(rows["embedding"], self.scale)
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        width = min(vectors.shape[1], self.vectors.shape[1])
        for left in range(0, len(ids), TILE[1]):
            columns = slice(left, left + TILE[1])
            for top in range(0, len(self.ids), TILE[0]):
                tile = slice(top, top + TILE[0])
                scores = product(self.vectors[tile, :width], vectors[columns, :width].T)
                fits = (self.labels[tile, None] == labels[columns]) == self.same_label
                fits &= self.ids[tile, None] != ids[columns]
                for window in range(len(self.low)):
                    better = fits & (scores > self.scores[window, tile, -1:])
                    better &= scores >= self.low[window, tile, None]
                    better &= scores <= self.high[window, tile, None]
                    at, of = np.nonzero(better)
                    if len(at):
                        self._merge(window, top + at, scores[at, of], ids[columns][of])

    def _merge(self, window: int, at: np.ndarray, scores: np.ndarray, others: np.ndarray) -> None:
        best, kept = self.scores[window], self.others[window]
        k, touched = best.shape[1], np.unique(at)
        at = np.concatenate([np.repeat(touched, k), at])
        scores = np.concatenate([best[touched].ravel(), scores])
        others = np.concatenate([kept[touched].ravel(), others])
        order = np.lexsort((others, ~scores, at))  # ~ turns the order of integers round
        first = np.searchsorted(at[order], touched)
        taken = order[(first[:, None] + np.arange(k)).ravel()]
        best[touched], kept[touched] = scores[taken].reshape(-1, k), others[taken].reshape(-1, k)

    def rows(self) -> pa.RecordBatch:
        window, anchor, nth = np.nonzero(self.scores > LOWEST)
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[anchor]), pa.array(window.astype(np.int32)),
             pa.array(self.others[window, anchor, nth]), pa.array(self.scores[window, anchor, nth])],
            names=["anchor_id", "window", "other_id", "score"],
        )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """The stream cut where the cell or the side changes."""
    for batch in batches:
        cell, is_row = batch["cell"].to_numpy(), batch["is_row"].to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((np.diff(cell) != 0) | (is_row[1:] != is_row[:-1])) + 1
        for start, end in pairwise([0, *cuts.tolist(), len(cell)]):
            if end > start:
                yield int(cell[start]), bool(is_row[start]), batch.slice(start, end - start)


def best_in_windows(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool, scale: int) -> DataFrame:
    """For each anchor and window of scores, the best ``k`` rows of its own or of other labels.

    ``rows`` has vec_id, label and embedding, each vec_id once; ``anchors`` has
    ``low`` and ``high`` as well, arrays with the bounds of its windows. Returns
    anchor_id, window (from 0), other_id, score and rank (from 1). An anchor
    never meets itself.
    """
    spark = rows.sparkSession
    n_anchors, n_rows = anchors.count(), rows.count()
    tall = max(1, -(-n_anchors // STRIPE_ANCHORS))
    busy = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // tall)
    wide = max(-(-n_anchors * n_rows // (tall * CELL_PAIRS)), min(busy, n_rows // LEAST_ROWS), 1)

    def stripe(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n))

    def all_of(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    columns = ("vec_id", "label", "embedding")
    held = anchors.select(*columns, "low", "high", stripe(tall).alias("__y"), all_of(wide).alias("__x"))
    passing = rows.select(*columns, all_of(tall).alias("__y"), stripe(wide).alias("__x"))
    cells = held.withColumn("is_row", F.lit(False)).unionByName(
        passing.withColumn("is_row", F.lit(True)), allowMissingColumns=True
    ).withColumn("cell", (F.col("__y") * wide + F.col("__x")).cast("bigint")).drop("__y", "__x")
    partitions = min(tall * wide, MOST_PARTITIONS)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, runs in groupby(_runs(batches), key=lambda run: run[0]):
            waiting, best = [], None
            for _, is_row, part in runs:
                if not is_row:
                    waiting.append(part)
                elif waiting:
                    best = best or _Best(pa.Table.from_batches(waiting), k, same_label, scale)
                    best.offer(part)
            if best:
                yield best.rows()

    kept = (
        cells.repartitionById(partitions, F.pmod("cell", F.lit(partitions)).cast("int"))
        .sortWithinPartitions("cell", "is_row", "vec_id")
        .mapInArrow(work, KEPT)
    )
    order = Window.partitionBy("anchor_id", "window").orderBy(F.col("score").desc(), "other_id")
    return kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def usable(rows: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id, label and embedding of the rows that can be scored, one per vec_id.

    Left out are rows without a vec_id, label or vector, and vectors with a null
    or non-finite component or one so large that a score could leave 64 bits. Of
    rows with the same vec_id the smallest by label and vector stays.
    """
    size = F.greatest(F.size("embedding"), F.lit(1))
    largest = F.sqrt(F.lit(float(HIGHEST)) / size) - 1
    in_range = F.forall("embedding", lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x.cast("double")) * scale < largest), F.lit(False)
    ))
    whole = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & in_range)
    row = F.struct(F.col("label").cast("bigint").alias("label"), "embedding")
    return whole.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(F.min(row).alias("r")).select("vec_id", "r.*")


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
         low_percent: int = 50, high_percent: int = 95, scale: int = 256) -> DataFrame:
    """The hardest rows of other labels for every anchor and each of its positives.

    ``rows`` has vec_id, label and embedding (an array of numbers); further
    columns are ignored. ``is_anchor`` is a condition on vec_id or label. A
    component x counts as floor(scale * x), and a score is the inner product of
    two such vectors; a shorter vector goes on with zeros. An anchor's positives
    are the ``positives`` best other rows of its label. Its negatives for one of
    them are the ``negatives`` best rows of other labels that score between
    ``low_percent`` and ``high_percent`` of the positive's score. Ties go to the
    smaller vec_id. See :func:`usable` for rows that take no part.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score; nothing where a positive has no such negative.
    """
    all_rows = written(usable(rows, scale), "scored-vectors")
    anchors = all_rows.filter(is_anchor)
    open_window = anchors.withColumns({
        "low": F.array(F.lit(LOWEST).cast("bigint")), "high": F.array(F.lit(HIGHEST).cast("bigint")),
    })
    found = written(best_in_windows(open_window, all_rows, positives, True, scale), "positives").select(
        "anchor_id", (F.col("rank") - 1).alias("window"), F.col("other_id").alias("positive_id"),
        F.col("score").alias("positive_score"),
    )
    exact = F.col("positive_score").cast("decimal(20,0)")  # percentages of it leave 64 bits
    bounds = F.struct("window", F.ceil(exact * low_percent / 100).cast("bigint").alias("low"),
                      F.floor(exact * high_percent / 100).cast("bigint").alias("high"))
    windows = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(bounds)).alias("w"))
    windowed = anchors.join(windows, "vec_id").select("vec_id", "label", "embedding", "w.low", "w.high")
    return best_in_windows(windowed, all_rows, negatives, False, scale).join(found, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
