"""Language-model scores by context-tree weighting over bytes.

A byte is eight binary decisions. For each decision there is a node for every
context of the last 0 to DEPTH bytes, holding how often the next bit was 0 or 1.
A node mixes the Krichevsky-Trofimov estimate of its own counts with what the
shorter contexts predict, each weighted by how well it explains the node's bits in
the training text. A context seen a few times thus follows the shorter ones until
its own bits speak against them, and no context length has to be chosen.

Nodes that would save less than WORTH over the whole training text are left out;
there, as for contexts never seen, the next shorter context answers. The model
grows with the corpus. What a task holds of it does not: beyond HELD_NODES nodes,
the texts are scored in several passes, each with the contexts of some endings.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from treeline.llm.store import written

DEPTH = 5
# Nats of training text that a node has to save.
WORTH = 0.5
HELD_NODES = 1 << 23
# At most so many words are common enough to be looked up in memory.
COMMON_WORDS = 1 << 20
# Distinct keys a task gathers before it passes them on.
HELD_KEYS = 1_000_000
SLICE_BYTES = 2_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)
CACHE_BITS = 21
END = xxh64_intdigest(b"") - (1 << 63)


def _word_key(word: bytes) -> int:
    return xxh64_intdigest(word) - (1 << 63)


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the DEPTH bytes before it as one number, and where texts start.

    A text is preceded by zero bytes.
    """
    data = np.frombuffer(b"".join(b"\0" * DEPTH + t for t in texts), np.uint8)
    codes = np.zeros(len(data) - DEPTH, np.uint64)
    for i in range(DEPTH + 1):
        codes = codes << np.uint64(8) | data[i : i + len(codes)]
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes) - sizes
    keep = np.ones(len(codes), bool)
    for i in range(DEPTH):  # drop the padding in front of all texts but the first
        keep[starts[1:] + DEPTH * np.arange(len(texts) - 1) + i] = False
    return codes[keep], starts


def _sliced(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    """Lower-cased words of each text, a few megabytes of texts at a time."""
    held, size = [], 0
    for text in texts:
        raw = (text or "").encode().lower()
        held.append(raw.split())
        size += len(raw)
        if size > SLICE_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def corpus_counts(docs: DataFrame) -> DataFrame:
    """How often each word ('w') and each byte with its context ('g') occurs: kind, key, n.

    The end of a text counts as a word and as a line-break byte.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: Counter[bytes] = Counter()
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

        def passed_on() -> Iterator[pd.DataFrame]:
            yield pd.DataFrame({"kind": "w", "key": [_word_key(w) for w in words], "n": list(words.values())})
            yield pd.DataFrame({"kind": "g", "key": keys.astype(np.int64), "n": counts})

        for batch in batches:
            for held in _sliced(batch["text"]):
                for one in held:
                    words.update(one)
                words[b""] += len(held)
                found, n = np.unique(_grams([b" ".join(w) + b"\n" for w in held])[0], return_counts=True)
                keys, at = np.unique(np.concatenate((keys, found)), return_inverse=True)
                counts = np.bincount(at, np.concatenate((counts, n)), len(keys)).astype(np.int64)
                if len(words) + len(keys) > HELD_KEYS:
                    yield from passed_on()
                    words.clear()
                    keys, counts = keys[:0], counts[:0]
        yield from passed_on()

    return docs.select("text").mapInPandas(count, "kind string, key bigint, n bigint").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after a shift that makes it exact to ten digits."""
    shift = np.zeros_like(x, np.float64)
    for i in range(8):
        shift += np.log(x + i)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - shift


def _chosen(codes: np.ndarray, depth: int, bit: int) -> np.ndarray:
    """The node of ``depth`` bytes that decides a bit of each byte.

    Depth above, then the context, then a 1 and the bits of the byte so far.
    """
    context = codes >> np.uint64(8) & np.uint64((1 << 8 * depth) - 1)
    so_far = np.uint64(1 << bit) | (codes & np.uint64(255)) >> np.uint64(8 - bit)
    return np.uint64(depth) << np.uint64(56) | context << np.uint64(8) | so_far


class Level:
    """The nodes of one context length: what each predicts, and what is served in its place."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, depth: int, above: Level | None):
        keys = np.concatenate([_chosen(codes, depth, k) for k in range(8)])
        bits = np.concatenate([codes >> np.uint64(7 - k) & np.uint64(1) for k in range(8)])
        self.keys, at = np.unique(keys, return_inverse=True)
        n = np.tile(counts, 8).astype(np.float64)
        total = np.bincount(at, n, len(self.keys))
        ones = np.bincount(at, bits * n, len(self.keys))
        zeros = total - ones
        shorter = fallback = np.full(len(self.keys), 0.5)
        if above:
            shared = self.keys & np.uint64((1 << 8 * depth) - 1) | np.uint64(depth - 1) << np.uint64(56)
            place = np.searchsorted(above.keys, shared)
            shorter, fallback = above.predicted[place], above.served[place]
        own = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi) - _log_gamma(total + 1)
        others = ones * np.log(shorter) + zeros * np.log1p(-shorter)
        weight = np.exp(own - np.logaddexp(own, others))
        self.predicted = np.clip(weight * (ones + 0.5) / (total + 1) + (1 - weight) * shorter, 1e-6, 1 - 1e-6)
        p = self.predicted
        self.kept = total * (p * np.log(p / fallback) + (1 - p) * np.log((1 - p) / (1 - fallback))) > WORTH
        self.served = np.where(self.kept, p, fallback)


def _short_levels(grams: DataFrame) -> list[Level]:
    """Depths 0 and 1, from the at most 65,536 pairs of neighbouring bytes."""
    pairs = grams.groupBy(F.col("key").bitwiseAND(0xFFFF).alias("key")).agg(F.sum("n").alias("n")).toArrow().to_pandas()
    codes, counts = pairs["key"].to_numpy(np.uint64), pairs["n"].to_numpy(np.int64)
    root = Level(codes, counts, 0, None)
    return [root, Level(codes, counts, 1, root)]


def _kept(level: Level) -> pd.DataFrame:
    return pd.DataFrame({"key": level.keys[level.kept].astype(np.int64), "p": level.predicted[level.kept].astype(np.float32)})


def train(counts: DataFrame) -> tuple[pd.DataFrame, DataFrame]:
    """The nodes that are served, with the chance of a 1: those of depths 0 and 1, and the rest.

    The longer contexts are worked out by the two bytes they end in (``ending``).
    A task holds the distinct contexts of one ending, however long the corpus.
    """
    grams = counts.filter("kind = 'g'").select("key", "n", F.shiftright("key", 8).bitwiseAND(0xFFFF).cast("int").alias("ending"))
    short = _short_levels(grams)

    def longer(key: tuple[int], group: pd.DataFrame) -> pd.DataFrame:
        codes, n = group["key"].to_numpy(np.uint64), group["n"].to_numpy()
        level, found = short[1], []
        for depth in range(2, DEPTH + 1):
            level = Level(codes, n, depth, level)
            found.append(_kept(level))
        return pd.concat(found).assign(ending=key[0])

    nodes = grams.groupBy("ending").applyInPandas(longer, "key bigint, p float, ending int")
    return pd.concat(map(_kept, short)), written(nodes, "contexts")


class Nodes:
    """Served nodes in memory, found by a hash of their keys.

    An entry keeps 32 further bits of the hash, so a node that is not there is
    taken for another about once in four billion times.
    """

    def __init__(self, nodes: pd.DataFrame):
        hashes = self._hash(nodes["key"].to_numpy(np.int64).view(np.uint64))
        order = np.argsort(hashes)
        self.bits = max(len(order), 2).bit_length()
        firsts = (hashes[order] >> np.uint64(64 - self.bits)).astype(np.int64)
        self.begins = np.searchsorted(firsts, np.arange((1 << self.bits) + 1)).astype(np.int32)
        self.marks = hashes[order].astype(np.uint32)
        self.p = nodes["p"].to_numpy(np.float32)[order]

    @staticmethod
    def _hash(keys: np.ndarray) -> np.ndarray:
        mixed = keys * MIX
        return (mixed ^ mixed >> np.uint64(32)) * MIX

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The chance of a 1 at each node, 0 where there is none."""
        hashes = self._hash(keys)
        place, marks = (hashes >> np.uint64(64 - self.bits)).astype(np.int64), hashes.astype(np.uint32)
        at, end = self.begins[place], self.begins[place + 1]
        out = np.zeros(len(keys))
        left = np.flatnonzero(at < end)
        while len(left):
            hit = self.marks[at[left]] == marks[left]
            out[left[hit]] = self.p[at[left[hit]]]
            left = left[~hit]
            at[left] += 1
            left = left[at[left] < end[left]]
        return out


class Scorer:
    """Log10 probabilities of bytes in context, remembered for those seen before.

    Of several passes, each answers for its own endings and gives 0 for others.
    """

    def __init__(self, nodes: Nodes, turn: int = 0, passes: int = 1):
        self.nodes, self.turn, self.passes = nodes, turn, passes
        self.codes = np.full(1 << CACHE_BITS, 2**64 - 1, np.uint64)
        self.values = np.zeros(1 << CACHE_BITS, np.float32)

    def _compute(self, codes: np.ndarray) -> np.ndarray:
        total = np.zeros(len(codes))
        for k in range(8):
            p = np.zeros(len(codes))
            left = np.arange(len(codes))
            for depth in range(DEPTH, -1, -1):  # the longest context that is served
                p[left] = self.nodes.find(_chosen(codes[left], depth, k))
                left = left[p[left] == 0]
            p[left] = 0.5
            total += np.log10(np.where(codes >> np.uint64(7 - k) & np.uint64(1), p, 1 - p))
        if self.passes > 1:
            total[(codes >> np.uint64(8) & np.uint64(0xFFFF)) % np.uint64(self.passes) != self.turn] = 0
        return total

    def score(self, codes: np.ndarray) -> np.ndarray:
        at = (codes * MIX >> np.uint64(64 - CACHE_BITS)).astype(np.int64)
        out = self.values[at].astype(np.float64)
        new = np.flatnonzero(self.codes[at] != codes)
        if len(new):
            distinct, inverse = np.unique(codes[new], return_inverse=True)
            values = self._compute(distinct).astype(np.float32)
            out[new] = values[inverse]
            slots = (distinct * MIX >> np.uint64(64 - CACHE_BITS)).astype(np.int64)
            self.values[slots], self.codes[slots] = values, distinct
            # Where two new ones met in one place, forget it rather than mix them up.
            self.codes[slots[self.values[slots] != values]] = 2**64 - 1
        return out


def held_out(doc_id: Column) -> Column:
    """One document in seven, chosen by a checksum of its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 7 == 2


def _text_scores(scorer: Scorer, held: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Log10 probability and number of bytes of each text, its end included."""
    codes, starts = _grams([b" ".join(words) + b"\n" for words in held])
    return np.add.reduceat(scorer.score(codes), starts), np.diff(np.r_[starts, len(codes)])


def _scored_by_part(rows: DataFrame, model: Broadcast, turn: int, passes: int) -> DataFrame:
    """``rows`` with the score of the bytes whose contexts are in this part of the model added."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(model.value, turn, passes)
        for batch in batches:
            found = [_text_scores(scorer, held)[0] for held in _sliced(batch["text"])]
            yield batch.assign(doc_id=batch["doc_id"].astype("Int64"), score=batch["score"] + np.concatenate(found))

    return rows.mapInPandas(add, rows.schema)


def score_documents(docs: DataFrame) -> DataFrame:
    """Every document under the byte model and under smoothed word counts.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score
    and bits_per_byte, one row per input row. Both scores are log10 probabilities
    of the lower-cased words and the end of the text; bits_per_byte is the code
    length that the byte model needs. Null and empty texts are an end alone. Rows
    without a doc_id are trained on.
    """
    spark = docs.sparkSession
    counts = written(corpus_counts(docs.filter(~held_out(F.col("doc_id")))), "counts")
    words = counts.filter("kind = 'w'").select("key", F.col("n").alias("c"))
    n, v = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("c")).first()
    # Fewer than COMMON_WORDS words can make up more than that share each.
    common = words.filter(F.col("c") > n / COMMON_WORDS).toArrow().to_pandas().sort_values("key")
    shared = spark.sparkContext.broadcast((common["key"].to_numpy(np.int64), np.log10(common["c"].to_numpy(np.float64) + 1)))
    short, longer = train(counts)
    passes = max(1, -(-longer.count() // HELD_NODES))

    def part(turn: int) -> Broadcast:
        nodes = longer.filter(F.col("ending") % passes == turn).select("key", "p").toArrow().to_pandas()
        return spark.sparkContext.broadcast(Nodes(pd.concat([short, nodes])))

    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"), "text", F.lit(0.0).alias("score")
    )
    for turn in range(passes - 1):
        model = part(turn)
        rows = written(_scored_by_part(rows, model, turn, passes), "partly-scored")
        model.destroy()
    last = part(passes - 1)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, logs = shared.value
        known = dict(zip(keys.tolist(), logs.tolist()))
        scorer = Scorer(last.value, passes - 1, passes)
        pick = np.random.default_rng()
        for batch in batches:
            at = 0
            for held in _sliced(batch["text"]):
                scores, sizes = _text_scores(scorer, held)
                rows = []
                for words in held:
                    tokens = list(map(_word_key, words)) + [END]
                    found = [known.get(t) for t in tokens]
                    rare = [t for t, f in zip(tokens, found) if f is None]
                    rows.append((len(tokens), sum(f for f in found if f is not None), rare))
                out = pd.DataFrame(rows, columns=["n_tokens", "common", "rare"])
                given = batch.iloc[at : at + len(held)]
                out["doc_id"] = given["doc_id"].astype("Int64").to_numpy()
                out["held_out"] = given["held_out"].to_numpy()
                out["score"] = given["score"].to_numpy() + scores
                out["n_bytes"] = sizes
                out["row"] = pick.integers(0, 2**63, len(held))
                at += len(held)
                yield out.astype({"doc_id": "Int64"})

    schema = (
        "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, common double, score double, n_bytes bigint, rare array<bigint>"
    )
    scored = written(rows.mapInPandas(score, schema), "scored")
    rare = (
        scored.select("row", F.explode("rare").alias("key")).join(words, "key", "left")
        .groupBy("row").agg(F.count(F.when(F.col("c").isNull(), 1)).alias("unknown"), F.sum(F.log10(F.col("c") + 1)).alias("sum"))
    )
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_tokens") - F.coalesce("unknown", F.lit(0))).alias("n_known"),
        F.lit(n).cast("bigint").alias("train_tokens"),
        (F.col("common") + F.coalesce("sum", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(n + v + 1)))).alias("base_score"),
        "score", (-F.col("score") / np.log10(2) / F.col("n_bytes")).alias("bits_per_byte"),
    )
