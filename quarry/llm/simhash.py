"""Near-duplicates by SimHash, found around the codewords of a covering code.

Two 23-bit halves of a fingerprint are each within three bits of exactly one
codeword of the perfect binary Golay code. A pair of codewords is an anchor;
every fingerprint has one home anchor. A fingerprint is copied to each anchor
that lies within the covering radius plus the allowed distance, about sixty of
them, and so it meets the home of every fingerprint it may be linked to.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from quarry.operators.components import components
from quarry.session import checkpoint_root
from quarry.sources.tables import read_table

CODE_BITS = 23
CODE_RADIUS = 3
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, the Golay code's polynomial
CROWDED_HOME = 256


def simhash(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer.

    A bit is set if it is set in over half of the shingles' hashes, repeated
    shingles included. A text with fewer words is one shingle; without any word
    its fingerprint is zero.
    """
    words = text.lower().split()  # on bytes: only A-Z change case, only ASCII blanks separate
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    ends = ends[size - 1:].tolist()
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(ends), 65_536):  # a block at a time bounds the memory of a very long text
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in
                           zip(starts[at:at + 65_536], ends[at:at + 65_536], strict=False)], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(ends), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint) of every row; a null text counts as empty."""

    @pandas_udf("bigint")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(text, shingle) for text in texts], dtype="int64")

    return docs.select("doc_id", of_texts(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("fingerprint"))


def links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Edges ``a``, ``b`` that connect all distinct fingerprints differing in at most ``max_bits`` (0 to 2) bits.

    A home with many fingerprints would compare each of them with every
    visitor. Pairs among such crowded homes are found by :func:`_close_keys`
    instead, whose groups are small by construction, so the work stays
    proportional to the fingerprints however close they lie.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    placed = _anchors(prints.select("fingerprint").distinct(), max_bits)
    homes = placed.where("excess = 0").select("anchor", F.col("fingerprint").alias("home_print")).checkpoint()
    crowded = homes.groupBy("anchor").count().where(F.col("count") > CROWDED_HOME).select("anchor")
    quiet = homes.join(crowded, "anchor", "left_anti")
    near = quiet.join(placed, "anchor").where(
        (F.col("home_print") != F.col("fingerprint"))
        & (F.bit_count(F.col("home_print").bitwiseXOR(F.col("fingerprint"))) <= max_bits))
    keyed = (homes.join(crowded, "anchor", "left_semi")
             .select("home_print", F.explode(_close_keys(F.col("home_print"), max_bits)).alias("key"))
             .groupBy("key").agg(F.collect_set("home_print").alias("members")).where(F.size("members") > 1)
             .select(F.array_min("members").alias("a"), F.explode("members").alias("b")))
    return (near.select(F.least("home_print", "fingerprint").alias("a"), F.greatest("home_print", "fingerprint").alias("b"))
            .unionByName(keyed.where("a != b")))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked,
    and ``component_id`` is the smallest ``doc_id`` reachable over links. Texts
    without words share fingerprint zero and are linked like any other. Rows
    without an id take part; their component is named after the ids it has, or
    null if it has none. Other columns of ``docs`` aren't read.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = components(links(classes, max_bits)).withColumnRenamed("node", "fingerprint")
    placed = classes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = placed.join(names, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def _close_keys(fingerprint: Column, max_bits: int) -> Column:
    """Keys of which two fingerprints share one exactly if they differ in at most ``max_bits`` bits.

    Two bits: the fingerprint and all values one bit away, as a value half-way
    lies next to both. One bit: the fingerprint with each bit cleared in turn,
    with that bit's position. At most 65 fingerprints can share a key.
    """
    ones = F.sequence(F.lit(0), F.lit(63))
    if max_bits == 2:
        flips = F.transform(ones, lambda i: F.struct(F.lit(0).alias("bit"), fingerprint.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), i)).alias("value")))
        return F.array_append(flips, F.struct(F.lit(0).alias("bit"), fingerprint.alias("value")))
    return F.transform(ones, lambda i: F.struct(i.alias("bit"), fingerprint.bitwiseAND(
        F.bitwise_not(F.call_function("shiftleft", F.lit(1).cast("long"), i))).alias("value")))


def _remainders() -> list[int]:
    """Remainder of each single bit of a 23-bit word under the code's polynomial."""
    found, value = [], 1
    for _ in range(CODE_BITS):
        found.append(value)
        value <<= 1
        if value >> 11:
            value ^= GENERATOR
    return found


def _flips(spark: SparkSession, extra: int) -> DataFrame:
    """For each remainder, the bits to flip to reach each codeword within the radius plus ``extra`` bits.

    The table's size depends on the code alone: 44,552 rows for two extra bits.
    """
    single = _remainders()
    rows = []
    for weight in range(CODE_RADIUS + extra + 1):
        for places in combinations(range(CODE_BITS), weight):
            remainder = flip = 0
            for place in places:
                remainder ^= single[place]
                flip |= 1 << place
            rows.append((remainder, flip, max(0, weight - CODE_RADIUS)))
    return spark.createDataFrame(pd.DataFrame(rows, columns=["remainder", "flip", "excess"]))


def _anchors(prints: DataFrame, max_bits: int) -> DataFrame:
    """Each fingerprint with its anchors, and by how many bits they lie beyond the covering radius."""
    mask = (1 << CODE_BITS) - 1

    def remainder(part: Column) -> Column:
        total = F.lit(0).cast("long")
        for bit in range(11):
            column = sum(1 << place for place, value in enumerate(_remainders()) if value >> bit & 1)
            total = total + F.shiftleft(F.bit_count(part.bitwiseAND(F.lit(column).cast("long"))).cast("long") % 2, bit)
        return total

    halves = prints.withColumn("low", F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long"))).withColumn(
        "high", F.shiftright("fingerprint", CODE_BITS).bitwiseAND(F.lit(mask).cast("long")))
    flips = _flips(prints.sparkSession, max_bits)
    one, two = (flips.select(*[F.col(c).alias(f"{name}_{c}") for c in flips.columns]) for name in ("low", "high"))
    placed = (halves.withColumn("low_part", remainder(F.col("low"))).withColumn("high_part", remainder(F.col("high")))
              .join(F.broadcast(one), F.col("low_part") == F.col("low_remainder"))
              .join(F.broadcast(two), (F.col("high_part") == F.col("high_remainder"))
                    & (F.col("low_excess") + F.col("high_excess") <= max_bits)))
    return placed.select("fingerprint", (F.col("low_excess") + F.col("high_excess")).alias("excess"),
                         F.col("low").bitwiseXOR(F.col("low_flip")).bitwiseOR(
                             F.shiftleft(F.col("high").bitwiseXOR(F.col("high_flip")), CODE_BITS)).alias("anchor"))
