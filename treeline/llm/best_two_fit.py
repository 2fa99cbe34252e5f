"""Packs documents into fixed-length training sequences by best-two-fit.

Packing depends on lengths alone, and there are only as many lengths as a
sequence has tokens. So the packing is planned over a histogram of lengths,
whose size does not grow with the corpus, and the documents are then dealt to
the planned places in parallel by their rank among documents of equal length.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from treeline.llm.store import written
from treeline.llm.wordids import default_tokenizer, word_ids

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
# Rows of one length that a single task ranks, on average.
RANKED_ROWS = 50_000


def token_pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048, end_id: int = 0,
                 with_ids: bool = False) -> DataFrame:
    """The documents' token ids with ``end_id`` after each, cut at ``capacity``.

    One row per piece: doc_id, piece (from 0), start, length and the CRC-32 of
    its ids as little-endian unsigned 32-bit integers. Only documents longer
    than ``capacity`` are cut. A null or empty text is the end id alone.
    ``with_ids`` adds the ids themselves, as those bytes.
    """
    path = tokenizer or default_tokenizer()
    width = 4 * capacity
    end = end_id.to_bytes(4, "little")
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].astype("Int64"), word_ids(path).encode(batch["text"])):
                ids += end
                for i in range(0, len(ids), width):
                    part = ids[i : i + width]
                    rows.append((doc_id, i // width, i // 4, len(part) // 4, crc32(part), part)[: len(columns)])
            out = pd.DataFrame(rows, columns=columns)
            yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInPandas(
        cut, PIECES + ", ids binary" * with_ids
    )


def _best_pair(left: np.ndarray, room: int) -> tuple[int, int]:
    """Two unpacked lengths with the largest sum up to ``room``; (0, 0) if none."""
    lengths = np.flatnonzero(left[:room])
    if not len(lengths):
        return 0, 0
    partner = np.searchsorted(lengths, room - lengths, "right") - 1
    # A length can pair with itself only if two such documents are left.
    alone = (partner >= 0) & (lengths[partner] == lengths) & (left[lengths] < 2)
    partner = np.where(alone, partner - 1, partner)
    total = np.where(partner >= 0, lengths + lengths[partner], 0)
    best = int(total.argmax())
    return (int(lengths[best]), int(lengths[partner[best]])) if total[best] else (0, 0)


def plan(counts: np.ndarray) -> list[tuple[int, dict[int, int]]]:
    """How to fill sequences: (how many alike, documents of each length in one).

    ``counts[n]`` is the number of documents of length n; the capacity is
    ``len(counts) - 1``. A sequence is filled greedily with the largest document
    that fits. While it has a gap, its smallest document gives way to two
    unpacked ones that fill the widened gap more tightly. The result is then
    repeated for as long as the same documents are left.
    """
    capacity = len(counts) - 1
    counts = counts.copy()
    bins = []
    while counts.any():
        left, gap, one = counts.copy(), capacity, {}
        while gap and len(fits := np.flatnonzero(left[: gap + 1])):
            n = int(fits[-1])
            take = int(min(left[n], gap // n))
            one[n] = one.get(n, 0) + take
            left[n] -= take
            gap -= n * take
        while gap:
            smallest = min(one)
            a, b = _best_pair(left, gap + smallest)
            if a + b <= smallest:
                break
            one[smallest] -= 1
            left[smallest] += 1
            if not one[smallest]:
                del one[smallest]
            for n in (a, b):
                one[n] = one.get(n, 0) + 1
                left[n] -= 1
            gap += smallest - a - b
        times = int(min(counts[n] // k for n, k in one.items()))
        for n, k in one.items():
            counts[n] -= times * k
        bins.append((times, one))
    return bins


def _places(bins: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, documents per sequence, offset), sorted."""
    rows, used, sequence = [], {}, 0
    for times, one in bins:
        offset = 0
        for n, k in sorted(one.items(), reverse=True):
            rows.append((n, used.get(n, 0), sequence, k, offset))
            used[n] = used.get(n, 0) + times * k
            offset += n * k
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Adds sequence_id and offset to pieces of 1 to ``capacity`` tokens.

    ``pieces`` is read three times, so pass a stored table. Equal rows are
    interchangeable and each gets a place of its own.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[length] = n
    places = _places(plan(counts))
    keys = places[:, 0] << 44 | places[:, 1] if len(places) else np.zeros(0, np.int64)

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        n, r = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        row = places[np.searchsorted(keys, n << 44 | r, "right") - 1]
        nth = r - row[:, 1]
        return pd.DataFrame({"sequence_id": row[:, 2] + nth // row[:, 3], "offset": row[:, 4] + nth % row[:, 3] * n})

    # Ranks among equal lengths: within salted groups first, then shifted by
    # the sizes of the groups before, so a common length is no task's burden.
    groups = max(1, int(counts.sum()) // RANKED_ROWS)
    salted = pieces.withColumn("__salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("__salt").rowsBetween(Window.unboundedPreceding, -1)
    shifts = salted.groupBy("length", "__salt").agg(F.count(F.lit(1)).alias("__n")).select(
        "length", "__salt", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before")
    )
    within = Window.partitionBy("length", "__salt").orderBy("doc_id", "piece", "ids_crc32")
    return (
        salted.withColumn("__rank", F.row_number().over(within) - 1)
        .join(shifts, ["length", "__salt"])
        .withColumn("__place", place("length", F.col("__rank") + F.col("__before")))
        .select(*pieces.columns, "__place.sequence_id", "__place.offset")
    )


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048) -> DataFrame:
    """All documents tokenised, cut where longer than ``capacity``, and packed."""
    return pack(written(token_pieces(docs, tokenizer, capacity), "pieces"), capacity)


def training_sequences(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048) -> DataFrame:
    """The packed sequences themselves: sequence_id, its documents' pieces in order and its token ids.

    ``ids`` are little-endian unsigned 32-bit integers, at most ``capacity`` of
    them, ready to be trained on. ``pieces`` has the doc_id, piece and length of
    each part, from which attention can be kept within documents.
    """
    placed = pack(written(token_pieces(docs, tokenizer, capacity, with_ids=True), "pieces"), capacity)
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids")))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.transform("parts", lambda p: F.struct(p["doc_id"], p["piece"], p["length"])).alias("pieces"),
        joined.alias("ids"),
    )
