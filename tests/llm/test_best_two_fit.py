from __future__ import annotations

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from tests.llm.rows import ODD_TEXTS, documents
from treeline.llm import best_two_fit
from treeline.llm.wordids import default_tokenizer, word_ids


def ids_of(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4")


def test_word_ids_equal_whole_text_encoding(spark, small):
    texts = [t[1] if isinstance(t, tuple) else t for t in ODD_TEXTS]
    texts += ["é a ́b", "ΑΣ ΣΑΣ", " x　y\x85z", "İ ŉ <|startoftext|>x"]
    texts += [r.text for r in spark.read.parquet(f"{small}/documents.parquet").select("text").limit(60).collect()]
    for text, got in zip(texts, word_ids(default_tokenizer()).encode(texts), strict=True):
        assert got == ids_of(text).tobytes(), text


def test_a_pair_replaces_the_smallest_document():
    counts = np.zeros(11, np.int64)
    counts[[6, 3, 2]] = 1, 1, 2  # greedy takes 6 + 3; 2 + 2 fill the gap the 3 leaves
    assert best_two_fit.plan(counts)[0] == (1, {6: 1, 2: 2})


def test_plan_uses_every_document_once_and_is_tight():
    pick = random.Random(5)
    for capacity in (1, 7, 64):
        counts = np.zeros(capacity + 1, np.int64)
        for _ in range(4000):
            counts[min(capacity, 1 + int(pick.expovariate(4 / capacity)))] += 1
        used = np.zeros_like(counts)
        for times, one in best_two_fit.plan(counts):
            assert 0 < sum(n * k for n, k in one.items()) <= capacity
            for n, k in one.items():
                used[n] += times * k
        assert (used == counts).all()
        total = int((counts * np.arange(capacity + 1)).sum())
        assert sum(t for t, _ in best_two_fit.plan(counts)) <= 1.01 * total / capacity + 1


def test_sequences_are_gapless_and_hold_every_token(spark, monkeypatch):
    monkeypatch.setattr(best_two_fit, "RANKED_ROWS", 4)
    docs = documents(spark, ODD_TEXTS)
    rows = best_two_fit.pack_documents(docs.union(docs).union(docs), capacity=100).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 100
    ids = np.append(ids_of(ODD_TEXTS[8]), np.uint32(0))
    assert {(r.piece, r.start, r.length, r.ids_crc32) for r in pieces[8]} == {
        (i, i * 100, len(part), crc32(part.astype("<u4").tobytes()))
        for i in range(-(-len(ids) // 100)) for part in [ids[i * 100:i * 100 + 100]]
    }
    assert len(pieces[0]) == 3 and pieces[0][0].length == 1  # a null text, three times
    assert sum(r.length for r in rows) == 3 * sum(len(ids_of(t[1] if isinstance(t, tuple) else t)) + 1 for t in ODD_TEXTS)


def test_empty_table(spark):
    assert best_two_fit.pack_documents(documents(spark, ["a"]).limit(0)).count() == 0


def test_training_sequences_hold_every_document(spark):
    docs = documents(spark, ODD_TEXTS)
    expected = defaultdict(list)
    for row in docs.collect():
        expected[row.doc_id].append(np.append(ids_of(row.text), 0).astype("<u4").tobytes())
    got = defaultdict(dict)
    for row in best_two_fit.training_sequences(docs, capacity=64).collect():
        at = 0
        for p in row.pieces:
            got[p.doc_id].setdefault(p.piece, []).append(bytes(row.ids[at : at + 4 * p.length]))
            at += 4 * p.length
        assert at == len(row.ids) <= 4 * 64
    assert got.keys() == expected.keys()
    for doc_id, pieces in got.items():
        if len(expected[doc_id]) == 1:
            assert b"".join(part for n in sorted(pieces) for part in pieces[n]) == expected[doc_id][0]
