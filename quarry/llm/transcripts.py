"""Chat transcripts turned into turns with roles, by a hidden Markov model.

Transcripts mark speakers in many ways and sometimes not at all. Each line is
reduced to its speaker marker and a few features. Hidden states say who speaks
and whether the line opens a turn; the most likely path of states through a
transcript (Viterbi) gives the roles, and the turns are written in one form.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: "other" stands for every speaker that has no role of its own here.
ROLES = ("user", "assistant", "system", "tool", "other")
STATES = 2 * len(ROLES)  # role and whether the line opens a turn: 2 * role + opens
#: Speaker names that open a line, before a colon or in brackets.
NAMES = ("user", "human", "q", "question", "me", "assistant", "ai", "bot", "a", "answer", "system", "tool", "other")
MARKER = re.compile(rf"\s*(?:#+\s*|<)?({'|'.join(NAMES)})\s*(?:[:>]|$)\s*", re.IGNORECASE)
KINDS = (len(NAMES) + 1) * 2 * 2  # marker or none; after an empty line or not; long or not
LONG_LINE = 160
TURN = "struct<role:string,text:string>"


@dataclass(frozen=True)
class TurnModel:
    """Log probabilities of the first state, of state after state, and of line kinds per state."""

    start: np.ndarray
    follow: np.ndarray
    emit: np.ndarray


def line_kinds(text: str) -> tuple[list[tuple[list[str], str, int]], np.ndarray]:
    """The lines that aren't blank and the kind of each.

    A line comes with the blank lines before it and the length of its marker.
    """
    lines, kinds, gap = [], [], []
    for line in text.split("\n"):
        if not line.strip():
            gap.append(line)
            continue
        marker = MARKER.match(line)
        name = 1 + NAMES.index(marker[1].lower()) if marker else 0
        lines.append((gap, line, marker.end() if marker else 0))
        kinds.append((name * 2 + bool(gap)) * 2 + (len(line) > LONG_LINE))
        gap = []
    return lines, np.array(kinds, np.int64)


def fit(labelled: DataFrame) -> TurnModel:
    """Learn from rows of ``text`` and ``states``, the state of each line that isn't blank.

    Counting runs on the executors; the model's size doesn't depend on the rows.
    """

    @pandas_udf("array<int>")
    def kinds_of(texts: pd.Series) -> pd.Series:
        return pd.Series([line_kinds(text)[1].astype(np.int32) for text in texts], dtype=object)

    lines = labelled.select(F.posexplode(F.arrays_zip("states", kinds_of("text").alias("kinds"), F.array_insert(
        "states", 1, -1).alias("before"))).alias("at", "line")).where("line.states IS NOT NULL AND line.kinds IS NOT NULL")
    counts = lines.groupBy("line.before", "line.states", "line.kinds").count().collect()
    start, follow, emit = np.ones(STATES), np.ones((STATES, STATES)), np.full((STATES, KINDS), 0.1)
    for role in ("tool", "other"):  # rare in examples, so their markers are known from the start
        at = (1 + NAMES.index(role)) * 4
        emit[2 * ROLES.index(role) + 1, at:at + 4] += 5
    for before, state, kind, n in counts:
        emit[state, kind] += n
        if before < 0:
            start[state] += n
        else:
            follow[before, state] += n
    return TurnModel(np.log(start / start.sum()), np.log(follow / follow.sum(1, keepdims=True)),
                     np.log(emit / emit.sum(1, keepdims=True)))


def viterbi(kinds: np.ndarray, model: TurnModel) -> np.ndarray:
    """The most likely states behind a sequence of line kinds."""
    best = model.start + model.emit[:, kinds[0]]
    came_from = np.zeros((len(kinds), STATES), np.int8)
    for at, kind in enumerate(kinds[1:], 1):
        paths = best[:, None] + model.follow
        came_from[at] = paths.argmax(0)
        best = paths.max(0) + model.emit[:, kind]
    states = np.zeros(len(kinds), np.int64)
    states[-1] = best.argmax()
    for at in range(len(kinds) - 1, 0, -1):
        states[at - 1] = came_from[at, states[at]]
    return states


def turns(text: str | None, model: TurnModel) -> list[dict[str, str]]:
    """The turns of one transcript; none for null or blank text. Empty turns are left out.

    A marker is cut off only where a turn opens. Blank lines within a turn and
    the indentation of its lines stay.
    """
    lines, kinds = line_kinds(text or "")
    found: list[dict] = []
    for (gap, line, marker), state in zip(lines, viterbi(kinds, model) if lines else [], strict=True):
        role, opens = ROLES[state // 2], state % 2
        if opens or not found or found[-1]["role"] != role:
            found.append({"role": role, "lines": [line[marker:]]})
        else:
            found[-1]["lines"] += [*gap, line]
    joined = [{"role": turn["role"], "text": "\n".join(turn["lines"]).lstrip("\r\n").rstrip()} for turn in found]
    return [turn for turn in joined if turn["text"]]


def parse(transcripts: DataFrame, model: TurnModel) -> DataFrame:
    """Add ``turns`` (role and text) and ``chat``, their canonical form, to each transcript ``text``."""

    @pandas_udf(f"array<{TURN}>")
    def turns_of(texts: pd.Series) -> pd.Series:
        return pd.Series([turns(text, model) for text in texts], dtype=object)

    return transcripts.withColumn("turns", turns_of("text")).withColumn("chat", canonical(F.col("turns")))


def canonical(parsed: Column) -> Column:
    """Turns as one string with a start line naming the role and an end mark each."""
    return F.array_join(F.transform(parsed, lambda turn: F.concat(
        F.lit("<|im_start|>"), turn["role"], F.lit("\n"), turn["text"], F.lit("<|im_end|>\n"))), "")
