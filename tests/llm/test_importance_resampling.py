from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256
from math import floor, log
from zlib import crc32

from tests.llm.rows import ODD_TEXTS, documents, prose
from treeline.llm import importance_resampling, queries
from treeline.llm.importance_resampling import hashed_features, resample

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features_of(text, words):
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return found, [" ".join(found[i : i + n]) for n in range(1, words + 1) for i in range(len(found) - n + 1)]


def drawn_by_hand(docs, target, percent=10, min_words=20, words=1, n=10_000, seed=2024):
    """The definition, document by document."""
    def bucket(feature):
        return crc32(feature.encode()) % n

    corpus, wanted = (Counter(bucket(f) for text in texts for f in features_of(text, words)[1])
                      for texts in ([t for _, t in docs], target))
    s_all, t_all = corpus.total(), wanted.total()
    rows, able = {}, []
    for doc_id, text in docs:
        found, features = features_of(text, words)
        gain = [floor(1000 * log((wanted[b] + 1) * (s_all + n) / ((corpus[b] + 1) * (t_all + n))))
                for b in map(bucket, features)]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + floor(-1000 * log(-log((h + 0.5) / 4294967296)))
        rows[doc_id] = [doc_id, len(features), weight, score, None]
        if len(found) >= min_words:
            able.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(able)[: percent * len(able) // 100], 1):
        rows[doc_id][4] = rank
    return sorted(map(tuple, rows.values()))


def test_documents_of_a_folder(spark, small):
    docs, target = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("documents", "benchmark"))
    expected = drawn_by_hand([(r.doc_id, r.text) for r in docs.collect()], [r.text for r in target.collect()])
    got = queries.resampled_documents(spark, small)
    assert sorted(map(tuple, got.collect())) == expected
    assert dict(got.dtypes) == dict.fromkeys(got.columns, "bigint")


def test_odd_texts_and_longer_features(spark):
    texts = [t for t in ODD_TEXTS if not isinstance(t, tuple)] + [prose(i, 30) for i in range(40)]
    docs = list(enumerate(texts))
    got = resample(documents(spark, docs), documents(spark, [prose(1, 50), None]), percent=50, words=3).collect()
    assert sorted(map(tuple, got)) == drawn_by_hand(docs, [prose(1, 50), None], percent=50, words=3)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = [(1, prose(1, 30))] * 3 + [(None, prose(2, 30)), (None, None)]
    got = resample(documents(spark, rows), documents(spark, [prose(1, 9)]), percent=100).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3, 4]
    nothing = documents(spark, ["a"]).limit(0)
    assert resample(nothing, nothing).count() == 0
    assert resample(documents(spark, [prose(1, 30)]), nothing, percent=100).first()["rank"] == 1


def test_slices_change_no_feature(monkeypatch):
    text = "Ab, c\x00dé  漢字 x9-" * 30
    whole = sorted(hashed_features(text, 3, 1000)[1].tolist())
    monkeypatch.setattr(importance_resampling, "SLICE_CHARS", 7)
    n_words, found = hashed_features(text, 3, 1000)
    assert sorted(found.tolist()) == whole
    assert n_words == len(features_of(text, 1)[0])
