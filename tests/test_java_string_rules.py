"""Java String semantics of the split, trim and hash expressions, against direct Python statements of the rules."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.functions.text import java_trim as java_trim_col
from quarry.functions.text import hash_bucket, jvm_string_hash, split_single_space, split_whitespace


def java_split(s: str, pattern: str) -> list[str]:
    """Java's ``s.split(pattern)``: no match gives [s]; otherwise trailing empty pieces are dropped."""
    if re.search(pattern, s) is None:
        return [s]
    pieces = re.split(pattern, s)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def java_trim(s: str) -> str:
    """Java's ``s.trim()``: drop leading and trailing characters at or below U+0020."""
    low = "".join(chr(i) for i in range(33))
    return s.strip(low)


# Separators, other control characters and Unicode line terminators that Java's $ would honour.
TEXT = st.lists(st.text(alphabet=" \t\r\nab\x0b\x0c\x01\x85\u2028", max_size=12), min_size=50, max_size=80)


def java_hash(s: str) -> int:
    """Java's ``s.hashCode()``: h = 31·h + u over UTF-16 code units, wrapping at 32 bits."""
    h = 0
    data = s.encode("utf-16-be", "surrogatepass")
    for i in range(0, len(data), 2):
        h = (31 * h + (data[i] << 8 | data[i + 1])) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


# Any text without lone surrogates (which a Spark string cannot hold), astral characters included.
WORDS = st.lists(st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=20),
                 min_size=50, max_size=80)


@settings(max_examples=5, deadline=None)
@given(WORDS)
def test_string_hash_and_bucket_follow_java(spark, words):
    df = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "i int, w string")
    rows = df.select("i", jvm_string_hash("w").alias("h"), hash_bucket("w", 24).alias("b")).collect()
    for r in rows:
        want = java_hash(words[r["i"]])
        assert r["h"] == want, repr(words[r["i"]])
        assert r["b"] == abs(want) % 24


@settings(max_examples=8, deadline=None)
@given(TEXT)
def test_split_and_trim_follow_java(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    rows = df.select("i", split_single_space("s").alias("one"), split_whitespace("s").alias("ws"),
                     java_trim_col("s").alias("t")).collect()
    for r in rows:
        s = texts[r["i"]]
        assert r["one"] == java_split(s, " "), repr(s)
        assert r["ws"] == java_split(s, r"[ \t\n\x0b\f\r]+"), repr(s)
        assert r["t"] == java_trim(s), repr(s)
