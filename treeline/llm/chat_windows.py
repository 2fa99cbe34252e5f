"""Formats conversations as training windows of limited length.

A conversation longer than the token budget becomes several windows. Each holds
a turn-aligned span chosen from the prefix sums of turn lengths, the system turn
in front and some of the turns before the span as context. Only assistant text
that no earlier window trains on lies under the loss mask.
"""

from __future__ import annotations

import re
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeline.llm.wordids import default_tokenizer, word_ids

OPEN, BODY, CLOSE = "<|start|>", "<|text|>", "<|end|>\n"
TURN = re.compile(re.escape(OPEN) + r"(.*?)" + re.escape(BODY) + r"(.*?)" + re.escape(CLOSE), re.S)
# What follows "<" or "[" in the control strings of common chat formats. A text
# gets a backslash in between, or one more where it already has some.
CONTROL = r"(?=\||/?s>|</?SYS>>|/?SYS>>|/?INST\]|/?(?:start|end)_of_turn>)"
ESCAPE = re.compile(r"([<\[])(\\*)" + CONTROL)
UNESCAPE = re.compile(r"([<\[])\\(\\*)" + CONTROL)

WINDOWS = (
    "array<struct<text:string,n_repeated:int,n_tokens:bigint,loss:array<struct<start:int,end:int>>>>"
)


def escape(text: str) -> str:
    return ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"\1\2", text)


def spans(lengths: list[int], system: bool, budget: int, history: int) -> list[tuple[int, int, int]]:
    """(context start, span start, span end) of each window.

    ``lengths`` are the turns' tokens. A span takes as many whole turns as fit
    beside the system turn and at most ``history`` tokens of repeated turns. A
    turn above the budget has a window of its own, which then exceeds it.
    """
    sums = [0, *accumulate(lengths)]
    first = int(system)
    windows, start = [], 0
    while start < len(lengths):
        fixed = sums[first] if start else 0
        context = start
        while context > first and sums[start] - sums[context - 1] <= history:
            context -= 1
        # The repeated turns give way, oldest first, to the next new turn.
        while context < start and fixed + sums[start + 1] - sums[context] > budget:
            context += 1
        end = start + 1
        while end < len(lengths) and fixed + sums[end + 1] - sums[context] <= budget:
            end += 1
        windows.append((context, start, end))
        start = end
    return windows


def _framed(role: str, text: str) -> tuple[str, str, str]:
    """The head, body and end of a turn as it stands in a window."""
    return f"{OPEN}{escape(role)}{BODY}", escape(text), CLOSE


def _render(turns: list[tuple[str, str]], repeated: int) -> tuple[str, list[dict]]:
    out, at, loss = [], 0, []
    for i, (role, text) in enumerate(turns):
        head, body, end = _framed(role, text)
        if role == "assistant" and i >= repeated and body:
            loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
        out.append(f"{head}{body}{end}")
        at += len(out[-1])
    return "".join(out), loss


def format_conversations(turns: DataFrame, tokenizer: str | None = None, budget: int = 2048,
                         history: int = 512) -> DataFrame:
    """conv_id and its windows, one row per conversation.

    ``turns`` has conv_id, turn, role and text, one row per turn; other columns
    are ignored. Turns are taken by turn number, missing numbers first and ties
    by role and text; repeated rows are turns of their own. A null role or text
    is empty. Rows without a conv_id form one conversation. A window gives its
    text, how many of its first turns are repeated from earlier windows, the
    tokens of that text and the loss mask as character spans of it.
    """
    path = tokenizer or default_tokenizer()

    @F.pandas_udf(WINDOWS)
    def windows_of(conversations: pd.Series) -> pd.Series:
        result = []
        for rows in conversations:
            said = [(r["role"], r["text"]) for r in rows]
            # A turn ends in white space, which no token crosses, so a window has the tokens of its turns.
            lengths = [len(ids) // 4 for ids in word_ids(path).encode("".join(_framed(*turn)) for turn in said)]
            system = said[0][0] == "system"
            windows = []
            for context, start, end in spans(lengths, system, budget, history):
                lead = said[:1] if system and start else []
                text, loss = _render(lead + said[context:end], len(lead) + start - context)
                windows.append({
                    "text": text, "n_repeated": len(lead) + start - context, "loss": loss,
                    "n_tokens": sum(lengths[context:end]) + (lengths[0] if lead else 0),
                })
            result.append(windows)
        return pd.Series(result)

    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id", windows_of("turns").alias("windows")
    )


def read_turns(windows: list[dict]) -> list[tuple[str, str]]:
    """The (role, text) of each turn once, parsed from a conversation's windows."""
    turns = []
    for window in windows:
        found = TURN.findall(window["text"])
        turns += [(unescape(role), unescape(text)) for role, text in found[window["n_repeated"] :]]
    return turns


def read_targets(windows: list[dict]) -> str:
    """All text under the loss mask, in order."""
    return "".join(unescape(w["text"][span["start"] : span["end"]]) for w in windows for span in w["loss"])
