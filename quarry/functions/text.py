"""String expressions that reproduce JVM string semantics with built-in Spark functions.

Java's ``String.split`` drops empty pieces at the end and ``String.trim``
removes every character at or below U+0020; Spark's ``split`` and ``trim``
differ on both counts. ``String.hashCode`` is rebuilt from UTF-16 code units.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Java's regex class \s matches: space, tab, LF, VT, FF, CR.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"
WHITESPACE_RUN = WHITESPACE_CLASS + "+"
SPACE = " "


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_split(text: Column | str, pattern: str, piece_class: str | None = None) -> Column:
    """Split like Java's ``text.split(pattern)``.

    Empty pieces at the end are dropped; an empty string gives one empty
    piece; a non-empty string made only of separators gives no pieces.
    ``piece_class`` is a regex matching one separator character run, used to
    strip separators off the end before splitting (defaults to ``pattern``).
    """
    text = col_(text)
    tail = (piece_class or pattern)
    # \z, not $: Java's $ also matches just before a final line terminator such as \r.
    stripped = F.regexp_replace(text, f"(?:{tail})+\\z", "")
    return (F.when((text != "") & (stripped == ""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, pattern)))


def split_whitespace(text: Column | str) -> Column:
    """Java ``split("\\s+")``."""
    return java_split(text, WHITESPACE_RUN, WHITESPACE_CLASS)


def split_single_space(text: Column | str) -> Column:
    """Java ``split(" ")``: every U+0020 cuts, doubled spaces give empty words."""
    return java_split(text, SPACE, SPACE)


def java_trim(text: Column | str) -> Column:
    """Java ``String.trim``: remove leading and trailing characters <= U+0020."""
    return F.regexp_replace(col_(text), "\\A[\\x00-\\x20]+|[\\x00-\\x20]+\\z", "")


_WRAP = 4294967296  # 2^32


def _fold_code_point(h: Column, cp: Column) -> Column:
    """One step of the hash for a code point: one UTF-16 unit below U+10000, else a surrogate pair."""
    above = cp - 65536
    high = F.lit(55296) + F.shiftright(above, 10)   # 0xD800 + top ten bits
    low = F.lit(56320) + (above % 1024)              # 0xDC00 + bottom ten bits
    return (F.when(cp < 65536, (h * 31 + cp) % _WRAP)
            .otherwise(((h * 31 + high) * 31 + low) % _WRAP))


def jvm_string_hash(text: Column | str) -> Column:
    """Java ``String.hashCode`` as an int: h = 31·h + u over UTF-16 units, wrapping at 32 bits.

    Code points come from ``ascii`` of each character; a code
    point above U+FFFF contributes its two surrogate units. The fold runs in
    bigint modulo 2^32 and is mapped back to the signed range at the end.
    """
    t = col_(text)
    # One pass splits the string into characters. An empty string gives the single code point 0
    # (ascii of ''), whose fold is 0 as required.
    code_points = F.transform(F.split(t, ""), lambda c: F.ascii(c).cast("bigint"))
    folded = F.aggregate(code_points, F.lit(0).cast("bigint"), _fold_code_point)
    # Map [0, 2^32) to the signed range with one reference to the fold, so it is evaluated once.
    return ((folded + 2147483648) % _WRAP - 2147483648).cast("int")


def hash_bucket(text: Column | str, num_buckets: int) -> Column:
    """|hashCode| mod num_buckets, with the absolute value taken in 64 bits.

    The result is made non-nullable so the optimizer does not add an inferred
    not-null filter that would evaluate the hash a second time.
    """
    return F.coalesce((F.abs(jvm_string_hash(text).cast("bigint")) % num_buckets).cast("int"), F.lit(0))
