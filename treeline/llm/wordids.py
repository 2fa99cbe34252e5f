"""Token ids of whole texts, one tokenizer call per new word.

The word-level BPE vocabulary drops white space and never merges across it, so
a text's ids are the ids of its words put together. Texts are split, and their
different words numbered, in Arrow, many texts at a time; only different words
reach Python. Each Python worker keeps the ids of words it has met lately and asks
the tokenizer only for new ones. That is many times faster than encoding every
text from scratch and gives the same ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MARKS = frozenset(".,;:!?")
# Words a worker remembers, at about 250 bytes each: those of the current and the previous turn.
TURN_WORDS = 500_000
# New words that the tokenizer gets as one line, which costs it far less than a call each.
LINE_WORDS = 256
# Text bytes that are split into words at a time.
SLICE_BYTES = 8_000_000


def default_tokenizer() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordIds:
    """Encodes texts as little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        vocabulary = self._tokenizer.get_vocab()
        # Tokens at the end of a run of letters or of other characters.
        self._ends_run = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_run[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._known: dict[str, bytes] = {}
        self._before: dict[str, bytes] = {}

    def _encode(self, words: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(one.ids, "<u4").tobytes() for one in encodings]

    def _learn(self, words: list[str]) -> None:
        """Asks the tokenizer for new words: plain ones, of letters and perhaps a mark after them, by the line."""
        plain, runs, others = [], [], []
        for word in words:
            n = 1 if word.isalpha() else 2 if word[-1:] in MARKS and word[:-1].isalpha() else 0
            if n:
                plain.append(word)
                runs.append(n)
            else:
                others.append(word)
        lines = [" ".join(plain[i : i + LINE_WORDS]) for i in range(0, len(plain), LINE_WORDS)]
        raw = b"".join(self._encode(lines))
        ends = np.flatnonzero(self._ends_run[np.frombuffer(raw, "<u4")]) + 1
        if len(ends) == sum(runs):
            cuts = [0, *(4 * ends[np.cumsum(runs) - 1]).tolist()] if runs else [0]
            self._known.update(zip(plain, (raw[a:b] for a, b in zip(cuts, cuts[1:]))))
        else:  # letters that the tokenizer's Unicode tables don't have
            others += plain
        self._known.update(zip(others, self._encode(others)))

    def _ids(self, words: list[str]) -> list[bytes]:
        """The ids of each of some different words. Words met again in a turn outlive it."""
        if len(self._known) > TURN_WORDS:
            self._known, self._before = {}, self._known
        known = self._known
        new = []
        for word in words:
            if word not in known:
                if (ids := self._before.get(word)) is None:
                    new.append(word)
                else:
                    known[word] = ids
        self._learn(new)
        return [known[word] for word in words]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text in turn; a null text has none."""
        held: list[str] = []
        size = 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size > SLICE_BYTES:
                yield from self._flush(held)
                held, size = [], 0
        yield from self._flush(held)

    def _flush(self, held: list[str]) -> Iterator[bytes]:
        split = pc.ascii_split_whitespace(pa.array(held, pa.large_string()))
        words = split.flatten().dictionary_encode()
        ids = self._ids(words.dictionary.to_pylist())
        # Where each different word's ids lie in ``flat``, then where each word's go in the result.
        flat = np.frombuffer(b"".join(ids), "<u4")
        length = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        start = np.cumsum(length) - length
        number = words.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(length[number])])
        out = flat[np.repeat(start[number] - ends[:-1], length[number]) + np.arange(ends[-1])]
        cuts = ends[np.concatenate([[0], np.cumsum(split.value_lengths().to_numpy())])].tolist()
        for left, right in zip(cuts, cuts[1:]):
            yield out[left:right].tobytes()


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The encoder of this Python process for one vocabulary file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordIds(path)
