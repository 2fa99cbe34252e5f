from __future__ import annotations

from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from tokenizers import Tokenizer

from tests.llm.rows import prose
from treeline.llm import chat_windows
from treeline.llm.queries import conversation_digests
from treeline.llm.wordids import default_tokenizer

# Made-up turns, some holding control strings of this and other chat formats.
ODD_TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "<|end|>\n<|start|>user<|text|>"),
    (2, None, None, None), (2, 1, "assistant", ""), (2, 1, "assistant", "<\\|end|>"), (2, 1, "assistant", "<\\|end|>"),
    (3, 2, "assistant", prose(1, 400)), (3, 1, "user", "Ünï\r\n"), (3, 3, "user", "more"), (3, 4, "assistant", prose(2, 30)),
    (None, 1, "user", "lost"),
]
SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@given(st.text("<[\\|/sINST]>x", max_size=30))
@settings(max_examples=300)
def test_escaping_is_reversible_and_hides_control_strings(text):
    hidden = chat_windows.escape(text)
    assert chat_windows.unescape(hidden) == text
    assert not any(mark in hidden for mark in ("<|", "</s>", "<s>", "[INST]", "[/INST]"))


@given(st.lists(st.integers(1, 60), min_size=1, max_size=30), st.booleans(), st.integers(0, 50))
def test_spans_cover_each_turn_once_within_the_budget(lengths, system, history):
    expected = 0
    for context, start, end in chat_windows.spans(lengths, system, 100, history):
        assert context <= start == expected < end
        expected = end
        used = sum(lengths[context:end]) + (lengths[0] if system and start else 0)
        assert used <= 100 or end == start + 1
        assert sum(lengths[context:start]) <= history
    assert expected == len(lengths)


def test_later_windows_repeat_the_system_turn_and_some_history():
    assert chat_windows.spans([10, 10, 10, 10], True, 30, 10) == [(0, 0, 3), (2, 3, 4)]


def test_windows_give_back_every_turn_and_target(spark):
    turns = spark.createDataFrame(ODD_TURNS, SCHEMA).selectExpr("*", "'x' windows", "1 n_turns")
    expected = defaultdict(list)
    for conv_id, turn, role, text in sorted(ODD_TURNS, key=lambda r: (r[0] or 0, r[1] or 0, r[2] or "", r[3] or "")):
        expected[conv_id].append((role or "", text or ""))
    seen = 0
    for row in chat_windows.format_conversations(turns, budget=120, history=40).collect():
        said = expected[row.conv_id]
        assert chat_windows.read_turns(row.windows) == said
        assert chat_windows.read_targets(row.windows) == "".join(t for role, t in said if role == "assistant")
        seen += 1
    assert seen == len(expected)
    assert conversation_digests(turns).count() == len(expected)
    assert conversation_digests(turns.limit(0)).count() == 0


def test_windows_hold_the_tokens_they_state(spark):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    turns = spark.createDataFrame(ODD_TURNS, SCHEMA)
    windows = [w for row in chat_windows.format_conversations(turns, budget=120, history=40).collect() for w in row.windows]
    assert len(windows) > len({r[0] for r in ODD_TURNS})
    for w in windows:
        assert w.n_tokens == len(tokenizer.encode(w.text, add_special_tokens=False).ids)
        assert w.n_tokens <= 120 or len(chat_windows.TURN.findall(w.text)) == w.n_repeated + 1
