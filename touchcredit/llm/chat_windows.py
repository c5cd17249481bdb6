"""Training text from conversations, cut into windows of a token budget.

Prefix sums over the turns' tokens choose spans that begin and end with whole turns. Every
window starts with the conversation's system turns and repeats a limited history; only the
assistant turns that are new in it count for the loss.

A turn is written as ``### role``, a line break, its text, ``</turn>`` and a line break. In
roles and texts a backslash goes before every backslash, ``###``, ``</turn>`` and, in roles,
line break, so the markers can't be forged and the texts can be read back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUDGET = 512
HISTORY = 128
_CONTROL = re.compile(r"\\|###|</turn>")
_TURN = re.compile(r"### ((?:\\.|[^\\\n])*)\n((?:\\.|[^\\])*?)</turn>\n", re.DOTALL)
_WINDOWS = "conv_id long, window int, repeated int, text string, loss array<struct<start:int,end:int>>"


class Turn(NamedTuple):
    """A turn read back from a window; ``start`` and ``end`` enclose its escaped text."""

    role: str
    text: str
    start: int
    end: int


def escape(text: str) -> str:
    """Put a backslash before everything that could be taken for a control string."""
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def parse(window: str) -> list[Turn]:
    """Read the turns of a formatted window."""
    return [Turn(unescape(m[1]), unescape(m[2]), m.start(2), m.end(2)) for m in _TURN.finditer(window)]


def spans(tokens: np.ndarray, system: int, budget: int, history: int) -> list[tuple[int, int, int]]:
    """Turn-aligned windows as (first turn repeated, first new turn, end).

    The first ``system`` turns go into every window. A window takes all turns that fit what
    they leave of the budget, and one at least.
    """
    sums = np.concatenate(([0], np.cumsum(tokens)))
    room = budget - sums[system]
    out, begin = [], system
    while begin < len(tokens) or not out:
        back = max(system, int(np.searchsorted(sums, sums[begin] - history)))
        while back < begin and begin < len(tokens) and sums[begin + 1] - sums[back] > room:
            back += 1
        end = int(np.searchsorted(sums, sums[back] + room, side="right")) - 1
        end = min(len(tokens), max(end, begin + 1))
        out.append((back, begin, end))
        begin = end
    return out


def _format(turns: list[dict], budget: int, history: int) -> Iterator[tuple[int, int, str, list[dict]]]:
    roles = [turn["role"] or "" for turn in turns]
    system = next((i for i, role in enumerate(roles) if role != "system"), len(roles))
    for number, (back, begin, end) in enumerate(spans(np.array([t["tokens"] for t in turns]), system, budget, history)):
        shown = [*range(system), *range(back, end)]
        new = begin if number else 0
        text, loss, size = [], [], 0
        for i in shown:
            head, body = "### " + escape(roles[i]).replace("\n", "\\\n") + "\n", escape(turns[i]["text"] or "")
            if roles[i] == "assistant" and i >= new:
                loss.append({"start": size + len(head), "end": size + len(head) + len(body)})
            text += [head, body, "</turn>\n"]
            size += len(head) + len(body) + len("</turn>\n")
        yield number, sum(i < new for i in shown), "".join(text), loss


def format_conversations(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Format all conversations (``conv_id, turn, role, text``) as windows.

    Returns ``conv_id``, ``window`` (from 0), ``repeated`` (how many turns at its start an
    earlier window has had), ``text``, and ``loss``, the code point spans that are trained
    on. ``budget`` and ``history`` count words between white space. A conversation is put
    together in one task; conversations are spread over all.

    Defined cases: null texts and roles are empty; a turn over the budget gets a window of
    its own, uncut; turns of equal number follow by role and text, repeated rows included;
    rows without a ``conv_id`` make one conversation; an empty table gives an empty result;
    other columns are ignored.
    """
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).alias("tokens")
    turn = F.struct("turn", "role", "text", tokens)
    whole = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(conv, *window) for conv, turns in zip(frame["conv_id"], frame["turns"]) for window in _format(list(turns), budget, history)]
            out = pd.DataFrame(rows, columns=["conv_id", "window", "repeated", "text", "loss"])
            yield out.astype({"conv_id": "Int64"})

    return whole.mapInPandas(write, _WINDOWS)


def read_back(windows: DataFrame) -> DataFrame:
    """Sum up conversations from their windows alone.

    Per ``conv_id``: ``n_turns``, ``turns_sha256`` over role and text of each turn with a line
    break after both, ``loss_chars`` and ``loss_sha256`` over the unescaped text under the
    loss spans, and ``formatted_chars`` of all windows.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            parsed = [parse(text)[skip:] for text, skip in zip(frame["text"], frame["repeated"])]
            trained = [[unescape(text[s["start"] : s["end"]]) for s in loss] for text, loss in zip(frame["text"], frame["loss"])]
            yield pd.DataFrame(
                {
                    "conv_id": frame["conv_id"].astype("Int64"), "window": frame["window"],
                    "n_turns": [len(turns) for turns in parsed],
                    "turns": ["".join(f"{t.role}\n{t.text}\n" for t in turns) for turns in parsed],
                    "trained": ["".join(texts) for texts in trained],
                    "chars": [len(text) for text in frame["text"]],
                }
            )

    schema = "conv_id long, window int, n_turns long, turns string, trained string, chars long"
    part = F.struct("window", "turns", "trained")
    loss = F.array_join(F.col("parts")["trained"], "")
    return (
        windows.mapInPandas(read, schema)
        .groupBy("conv_id")
        .agg(F.sum("n_turns").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.sort_array(F.collect_list(part)).alias("parts"))
        .select(
            "conv_id", "n_turns", F.sha2(F.array_join(F.col("parts")["turns"], ""), 256).alias("turns_sha256"),
            F.char_length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars",
        )
    )
