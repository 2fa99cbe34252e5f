from __future__ import annotations

import re
from hashlib import sha256

from tests.llm.rows import ODD_TEXTS, documents, prose
from treeline.llm import winnowing


def plain_words(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def plain_judge(text, items):
    words, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        passage = plain_words(item)
        n = min(13, len(passage))
        windows = {tuple(passage[i:i + n]) for i in range(len(passage) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item_id))
    digest = sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words)


def test_matches_a_plain_search(spark):
    items = [(i, prose(900 + i, 30)) for i in range(12)] + [(12, prose(900, 30)), (13, "Én Short itém!"), (14, ""), (15, None), (16, "Oneword")]
    cut = [item.split() for _, item in items[:12]]
    texts = ODD_TEXTS + [
        prose(50, 40) + " " + " ".join(cut[2][4:17]).upper() + ". " + prose(51, 300),  # exactly 13 words
        prose(50, 40) + " " + " ".join(cut[2][4:16]) + " " + prose(52, 40),  # one too few
        " ".join(cut[3]), " ".join(cut[4][:20] + cut[5][3:]) + prose(53, 2000), "x Én, short itém y", "ÉN short itém", "so: oneword oneword",
        " ".join(cut[0] + cut[0]),
    ]
    docs = documents(spark, [t[1] if isinstance(t, tuple) else t for t in texts])
    bench = spark.createDataFrame(items, "item_id bigint, text string").selectExpr("*", "'x' words", "1 length")
    got = {r.doc_id: tuple(r)[1:] for r in winnowing.judge(docs, bench).collect()}
    for i, t in enumerate(texts):
        assert got[i] == plain_judge(t[1] if isinstance(t, tuple) else t, items), i
    kept = winnowing.clean(docs, bench)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, v in got.items() if not v[-1]}


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    item = prose(900, 30)
    docs = documents(spark, [(1, item), (1, item), (None, item), (2, "fine")])
    bench = spark.createDataFrame([(1, item), (1, item), (None, item)], "item_id bigint, text string")
    got = sorted(((r.doc_id or 0), r.n_hit, r.n_items) for r in winnowing.judge(docs, bench).collect())
    assert got == [(0, 0, 0), (1, 30, 1), (1, 30, 1), (2, 0, 0)]
    assert [r.doc_id for r in winnowing.clean(docs, bench).collect()] == [2]
    assert winnowing.judge(docs, bench.limit(0)).filter("contaminated").count() == 0
    assert winnowing.judge(docs.limit(0), bench).count() == 0
