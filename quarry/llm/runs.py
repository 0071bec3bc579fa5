"""Passages that repeat themselves back to back, such as ``buy now buy now buy now buy now``.

A run of period ``q`` equals itself when moved by ``q`` words, so it lies on a
diagonal of the table that compares a text with itself. Seeds on that diagonal
are grams that recur ``q`` words later; the first one is extended and covers
the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.llm.bpe import blocks

MIN_REPEATS = 4
MIN_WORDS = 6
ANSWER = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def word_codes(words: list[bytes]) -> np.ndarray:
    """A number for each word, equal for equal words."""
    codes: dict[bytes, int] = {}
    return np.fromiter((codes.setdefault(word, len(codes)) for word in words), np.int64, len(words))


def seeds(codes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Gram size, positions and lags of grams that recur, for sizes 1, 2, 4 and so on.

    Lags lie between half the size and the size. A run of three or more repeats
    of a period that long overlaps its moved copy by at least the size, so each
    of the run's grams is a seed. Being as long as the period, a gram can't recur
    sooner within the run; it is enough to pair it with its next occurrence, and
    a frequent gram never makes pairs with all others. Only grams that recur are
    doubled, which ends the search early in ordinary text.
    """
    names, at, size = codes, np.arange(len(codes)), 1
    while len(at) > 1:
        order = np.argsort(names, kind="stable")
        places, sorted_names = at[order], names[order]
        same = sorted_names[1:] == sorted_names[:-1]
        lags = np.diff(places)
        fits = same & (2 * lags > size) & (lags <= size)
        yield size, places[:-1][fits], lags[fits]
        recurs = np.append(same, False) | np.insert(same, 0, False)
        name_at = np.full(len(codes) + size, -1)
        name_at[places[recurs]] = np.insert(np.cumsum(~same), 0, 0)[recurs]
        at = np.flatnonzero((name_at[:-size] >= 0) & (name_at[size:] >= 0))
        names = name_at[at] * len(codes) + name_at[at + size]
        size *= 2


def find_runs(codes: np.ndarray, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs, by start, then period.

    A run is as long as possible, its period as short as possible, and it holds
    at least ``min_words`` words and ``min_repeats`` (3 or more) times its period.
    """
    if min_repeats < 3:
        raise ValueError("min_repeats must be 3 or more")
    found = []
    for size, places, lags in seeds(codes):
        covered: dict[int, int] = {}  # per lag, the position up to which its diagonal is known
        for start, lag in zip(places[order := np.lexsort((places, lags))].tolist(), lags[order].tolist(), strict=True):
            if start < covered.get(lag, 0):
                continue
            end = covered[lag] = _first_difference(codes, start + size, lag)
            if end + lag - start >= max(min_words, min_repeats * lag):
                found.append((start, end + lag - start, lag))
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse_runs(docs: DataFrame, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed``, the text's words with each run cut to its first period.

    Words are separated by ASCII blanks and joined by one space. A word that
    stands in several runs goes if any of them drops it. A null, empty or blank
    text has no runs and an empty ``collapsed``. Repeated rows are answered
    each; other columns aren't read.
    """

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in blocks(batch)):
            runs, texts = [], []
            for text in block["text"].cast(pa.binary()).to_pylist():
                words = text.split()
                own = find_runs(word_codes(words), min_repeats, min_words)
                keep = np.ones(len(words), bool)
                for start, length, period in own:
                    keep[start + period:start + length] = False
                runs.append([{"start": a, "length": b, "period": c} for a, b, c in own])
                texts.append(b" ".join([words[i] for i in np.flatnonzero(keep)] if own else words).decode())
            yield pa.RecordBatch.from_arrays([block["doc_id"], pa.array(runs, kind), pa.array(texts, pa.string())],
                                             ["doc_id", "runs", "collapsed"])

    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(answer, StructType([rows.schema["doc_id"], *StructType.fromDDL(ANSWER)]))


def _first_difference(codes: np.ndarray, start: int, lag: int) -> int:
    """First position from ``start`` on whose word differs from the one ``lag`` later, or that has none."""
    step = 64
    while True:
        later = codes[start + lag:start + lag + step]
        differs = np.flatnonzero(codes[start:start + len(later)] != later)
        if len(differs):
            return start + int(differs[0])
        start += len(later)
        if len(later) < step:
            return start
        step *= 4
