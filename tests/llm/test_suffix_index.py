from __future__ import annotations

from tests.llm.rows import ODD_TEXTS, documents, prose
from treeline.llm import suffix_index


def plain_removal(texts):
    """Removal by looking every 50-byte string up among all earlier documents."""
    seen, out = set(), {}
    for i, t in enumerate(texts):
        raw = (t or "").encode()
        windows = [raw[j:j + 50] for j in range(len(raw) - 49)]
        gone = [False] * len(raw)
        for j, w in enumerate(windows):
            if w in seen:
                gone[j:j + 50] = [True] * 50
        seen.update(windows)
        spans = sum(g and not (j and gone[j - 1]) for j, g in enumerate(gone))
        out[i] = (len(raw), sum(gone), spans, bytes(b for b, g in zip(raw, gone) if not g))
    return out


def cases():
    long = prose(70, 60)
    return [t[1] if isinstance(t, tuple) else t for t in ODD_TEXTS] + [
        prose(71, 30) + long[40:90] + prose(72, 30), long, prose(73, 30) + long[100:149] + prose(74, 5), long[7:60] + long[30:95],
        "ü" * 60, "x" + "ü" * 40, "a" * 300, "b" + "a" * 70, long + long, long[:49], long[:50],
    ]


def test_matches_a_plain_search(spark):
    texts = cases()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in
           suffix_index.remove_repeats(documents(spark, texts).repartition(5)).collect()}
    assert got == plain_removal(texts)


def test_batches_match_one_pass_and_levels_merge(spark):
    texts = cases()
    docs, index, got = documents(spark, texts), suffix_index.SuffixIndex(spark), {}
    for k in range(3):
        lot = docs.filter(f"doc_id % 100 >= {k * 9} AND doc_id % 100 < {k * 9 + 9}")
        for r in suffix_index.without_repeats(lot, index.repeated(lot, docs)).collect():
            got[r.doc_id] = (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
        index.add(lot)
    assert got == plain_removal(texts)
    assert [size for size, _ in index.levels] == [2, 1]


def test_missing_ids_repeated_rows_and_empty_table(spark):
    text = prose(1, 40)
    docs = documents(spark, [(2, text), (2, text), (None, text), (5, text)])
    got = sorted((r.doc_id or 0, r.n_removed > 0) for r in suffix_index.remove_repeats(docs).collect())
    assert got == [(0, False), (2, False), (2, False), (5, True)]
    assert suffix_index.remove_repeats(docs.limit(0)).count() == 0


def test_strings_across_the_pieces_of_a_long_text(spark):
    long = prose(75, 45_000)
    edge = suffix_index.SLICE_BYTES
    assert len(long) > edge + 300
    texts = [long, "x" + long[edge - 200 : edge + 200] + "y", prose(76, 30) + long[edge - 25 : edge + 25]]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in
           suffix_index.remove_repeats(documents(spark, texts)).collect()}
    assert got == plain_removal(texts)
