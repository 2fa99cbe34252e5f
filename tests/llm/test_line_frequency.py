from __future__ import annotations

from collections import Counter

from tests.llm.rows import ODD_TEXTS, documents, prose
from treeline.llm import line_frequency


def plain_measures(text):
    text = text or ""
    words = [w.decode() for w in text.encode().split()]
    seen = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    inside = {j for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    lines, dups = [], 0
    for line in text.split("\n"):
        if line.encode().split():
            dups += line in lines
            lines.append(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dups, len(inside)


def test_measures_match_a_plain_count(spark):
    docs = documents(spark, ODD_TEXTS)
    got = Counter(tuple(r)[1:6] for r in line_frequency.judge(docs).collect())
    assert got == Counter(plain_measures(t[1] if isinstance(t, tuple) else t) for t in ODD_TEXTS)


def site(copies):
    """Documents of one host that share a menu, three of them little else."""
    menu = "Home 1\nProducts and prices for everyone who wants them today and tomorrow\n"
    full = [menu + prose(100 + i, 80) for i in range(copies)]
    thin = [menu + "\n".join([prose(7, 70)]) + f"\n{prose(500 + i, 8)}" for i in range(copies)]
    return full, thin


def test_recurring_lines_go_and_depleted_documents_are_rejected(spark):
    full, thin = site(12)
    rows = [(i, t, "h") for i, t in enumerate(full + thin)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    kept = {r.doc_id: r.kept for r in line_frequency.judge(docs, min_docs=5).collect()}
    assert all(kept[i] for i in range(12))
    assert kept[12] and not any(kept[i] for i in range(13, 24))  # the first keeps its lines
    texts = {r.doc_id: r.text for r in line_frequency.clean(docs, min_docs=5).collect()}
    assert sorted(texts) == list(range(13))
    assert texts[0] == full[0] and texts[1] == full[1].split("\n")[-1]


def test_limit_does_not_grow_with_the_host(spark):
    line = "All rights reserved by the owners of this site"
    texts = [f"{line}\n{prose(i, 60)}" for i in range(21)] + [prose(i, 2) for i in range(100, 600)]
    docs = spark.createDataFrame([(i, t, "h") for i, t in enumerate(texts)], "doc_id bigint, text string, source string")
    kept = {r.doc_id: r.text for r in line_frequency.clean(docs).collect()}
    assert [i for i, t in kept.items() if line in t] == [0] and len(kept) == 21


def test_every_removed_occurrence_counts(spark):
    line = "Subscribe to our letter for more of this"
    texts = [f"{line}\n{prose(i, 60)}" for i in range(6)] + ["\n".join([f"{line}\n{prose(900 + i, 3)}" for i in range(20)])]
    rows = [(i, t, "h") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[1]], "doc_id bigint, text string, source string")
    removed = Counter((r.doc_id, r.n_removed_words, r.kept) for r in line_frequency.judge(docs, min_docs=5).collect())
    assert removed == Counter([(0, 0, True), *((i, 8, True) for i in (1, 1, 2, 3, 4, 5)), (6, 160, False)])


def test_other_hosts_do_not_count(spark):
    full, thin = site(6)
    rows = [(i, t, f"h{i}") for i, t in enumerate(full + thin)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    assert all(r.kept for r in line_frequency.judge(docs, min_docs=1).collect())


def test_clean_keeps_columns_and_survives_odd_and_empty_tables(spark):
    docs = documents(spark, ODD_TEXTS)
    out = line_frequency.clean(docs)
    assert out.columns == docs.columns
    assert {r.doc_id for r in out.collect()} == {6, 7, 8}
    assert line_frequency.judge(docs.limit(0)).count() == 0
    assert line_frequency.clean(docs.limit(0)).count() == 0
