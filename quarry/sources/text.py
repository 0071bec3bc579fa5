"""Parsers for plain-text records: whitespace- or comma-separated fields, with a quarantine.

A record is split the way Java's ``String.split`` splits (trailing empty pieces
dropped, a leading separator giving an empty first piece). A record is good when
it has the expected number of pieces and the numeric pieces are decimal numbers;
everything else goes to a quarantine table with its id and text instead of
stopping the job. Good and quarantined rows together are exactly the input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import java_split, split_whitespace

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The non-finite spellings Java's Double.parseDouble accepts.
NONFINITE_PATTERN = r"\A[+-]?(NaN|Infinity)\z"


@dataclass
class Parsed:
    """The two outputs of a parse: good rows and quarantined rows."""
    good: DataFrame
    quarantine: DataFrame


def is_number(piece: Column, finite: bool) -> Column:
    ok = piece.rlike(DECIMAL_PATTERN)
    if finite:
        ok = ok & (F.abs(piece.try_cast("double")) < float("inf"))  # 1e999 is a number but becomes infinite
    else:
        ok = ok | piece.rlike(NONFINITE_PATTERN)
    return F.coalesce(ok, F.lit(False))


def parse_records(lines: DataFrame, text_col: str, id_cols: list[str], pieces: Column,
                  fields: list[tuple[str, str] | None], required_numeric: list[int],
                  finite: bool) -> Parsed:
    """Split each line with ``pieces`` and type the fields.

    ``fields`` has one entry per expected piece: ``(name, type)`` to keep it
    (type "double" or "string"), or None to drop it. ``required_numeric`` lists
    the piece indexes that must be numbers for the line to be good.
    """
    n = len(fields)
    # The pieces come out of a one-element outer explode: a filter on a generated column
    # cannot be pushed below the generator, so the split runs once per line instead of
    # being copied into every test of the filter.
    split = lines.select(*[F.col(c) for c in id_cols], F.col(text_col),
                         F.explode_outer(F.array(pieces)).alias("_p"))
    good_cond = F.size("_p") == n
    for i in required_numeric:
        good_cond = good_cond & is_number(F.get(F.col("_p"), i), finite)
    split = split.withColumn("_good", F.coalesce(good_cond, F.lit(False)))
    out_cols = []
    for i, spec in enumerate(fields):
        if spec is None:
            continue
        name, typ = spec
        piece = F.get(F.col("_p"), i)
        out_cols.append((piece.try_cast("double") if typ == "double" else piece).alias(name))
    good = split.where("_good").select(*[F.col(c) for c in id_cols], *out_cols)
    bad = split.where(~F.col("_good")).select(*[F.col(c) for c in id_cols], F.col(text_col))
    return Parsed(good, bad)


def parse_whitespace_records(lines: DataFrame, fields: list[tuple[str, str] | None],
                             required_numeric: list[int], finite: bool = False,
                             text_col: str = "line", id_cols: list[str] | None = None) -> Parsed:
    """Records whose fields are separated by runs of whitespace."""
    ids = id_cols if id_cols is not None else ["line_no"]
    return parse_records(lines, text_col, ids, split_whitespace(text_col), fields, required_numeric, finite)


def parse_comma_records(lines: DataFrame, fields: list[tuple[str, str] | None],
                        required_numeric: list[int], finite: bool = True,
                        text_col: str = "value", id_cols: list[str] | None = None) -> Parsed:
    """Records split at every comma with no quoting, trailing empty fields dropped."""
    return parse_records(lines, text_col, id_cols or [], java_split(text_col, ",", ","),
                         fields, required_numeric, finite)


def read_text_lines(spark: SparkSession, path: str, skip_header: bool = False) -> DataFrame:
    """Read a text file or folder as (value, file) lines, optionally dropping each file's first line.

    The header of a file is the first line of its split that starts at byte 0
    (``_metadata.file_block_start``), i.e. the smallest row id within that split.
    Only those splits are grouped, one row per file survives the partial
    aggregation, and the anti-join side is bounded by the number of files.
    """
    df = spark.read.text(path).select(
        F.col("value"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"))
    if not skip_header:
        return df.drop("_block")
    df = df.withColumn("_mid", F.monotonically_increasing_id())
    first = (df.where(F.col("_block") == 0).groupBy("file")
             .agg(F.min("_mid").alias("_mid")))
    return df.join(F.broadcast(first), ["file", "_mid"], "left_anti").drop("_mid", "_block")
