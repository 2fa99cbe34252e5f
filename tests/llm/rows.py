"""Small document tables with odd rows: nulls, empty and long texts, repeated
rows, and extra columns named like the operators' own. All texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, length string, __salt int"

WORDS = "ba be bi bo bu da de di do du ga ge gi go gu ka ke ki ko ku".split()


def prose(seed: int, n_words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(WORDS, k=pick.randint(1, 4))) for _ in range(n_words))


def documents(spark, texts):
    """A table of ``texts``, each a text or a (doc_id, text) pair."""
    rows = []
    for i, t in enumerate(texts):
        doc_id, text = t if isinstance(t, tuple) else (i, t)
        rows.append((doc_id, text, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"host{i % 2}",
                     None if text is None else len(text), "x", "y", 3))
    return spark.createDataFrame(rows, SCHEMA)


ODD_TEXTS = [
    None, "", " \n\t ", "one", "Ünïcödé wörds — 漢字   \x1c|x", "<|endoftext|> don't it's 12,345",
    prose(1, 120), prose(1, 120), prose(2, 6000), "a b c a b c a b c", "same\nsame\n\nother\nsame",
    (6, prose(1, 120)), (None, prose(3, 60)), (None, None),
]
