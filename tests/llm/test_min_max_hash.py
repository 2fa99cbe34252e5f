from __future__ import annotations

import random

import numpy as np

from tests.llm.rows import ODD_TEXTS, documents, prose
from treeline.llm import min_max_hash


def plain_components(texts, width, percent):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        n = min(width, len(w))
        sets.append({tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set())
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


def test_matches_all_pairs(spark):
    pick = random.Random(3)
    texts = [t[1] if isinstance(t, tuple) else t for t in ODD_TEXTS] + ["One", "one two three", "one two  THREE"]
    for group in range(6):
        words = prose(40 + group, 150).split()
        for _ in range(12):  # edits add up, so that chains of links form
            words = list(words)
            for _ in range(group):
                words[pick.randrange(len(words))] = prose(pick.random(), 1)
            texts.append(" ".join(words))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in
           min_max_hash.near_duplicates(documents(spark, texts), 4).collect()}
    assert got == plain_components(texts, 4, 80)


def test_parity_maps_never_overstate_the_difference():
    pick = np.random.default_rng(5)
    for size in (0, 1, 40, 900, 5000):
        common, left, right = (np.unique(pick.integers(0, 2**63, n, np.uint64)) for n in (size, size // 3 + 1, size // 9))
        x, y = np.union1d(common, left), np.union1d(common, right)
        maps = (min_max_hash._parity(x) ^ min_max_hash._parity(y)).tolist()
        assert sum((word % 2**64).bit_count() for word in maps) <= len(np.setxor1d(x, y))


def test_clean_with_repeated_rows_missing_ids_and_empty_tables(spark):
    text = prose(1, 50)
    docs = documents(spark, [(3, text), (3, text), (None, text), (1, text + " end"), (7, None), (8, ""), (9, prose(2, 9))])
    out = min_max_hash.clean(docs)
    assert out.columns == docs.columns
    assert sorted(r.doc_id for r in out.collect()) == [1, 7, 8, 9]
    assert min_max_hash.near_duplicates(docs.limit(0)).count() == 0
