"""Removal of long passages that occur more than once in a corpus.

New batches of texts get suffix arrays of their own. Only some suffixes are
kept: of each stretch of ``SPACING`` positions the one whose next bytes have the
smallest hash, so that equal passages keep equal suffixes. A batch's array is
scanned together with the existing levels for suffixes with a long common
start, and levels of equal size are merged, so a suffix is rewritten a
logarithmic number of times. What lies around the suffixes that match is then
compared byte for byte through digests of whole windows.

Texts stay where they are. What is found about them is written by partition of
the input, and each task picks up the part about its own rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from quarry.llm.bpe import blocks
from quarry.session import file_system, work_dir
from quarry.sources.tables import read_table

MATCH_BYTES = 200
GRAM_BYTES = 16
BATCHES = 4
SLICE_BYTES = 4 << 20
MIXERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)
BLOCK_WINDOWS = 16
WINDOWS = "row long, at long, before int, size int"


def spacing(match: int) -> int:
    """Positions of which one suffix is kept: as many as leave room for a gram within ``match`` bytes."""
    return match * 5 // 8


def kept_suffixes(data: bytes, match: int = MATCH_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the kept suffixes of a text start, how far before that their first window starts, and how many windows they have.

    A window is a string of ``match`` bytes. Each window belongs to the suffix
    that starts at its smallest gram hash within the first :func:`spacing`
    positions, the leftmost of equal ones. The choice rests on the window's
    bytes alone, so equal windows belong to suffixes at the same distance.
    """
    parts = [(np.empty(0, np.int64),) * 3]
    for start in range(0, len(data) - match + 1, SLICE_BYTES):
        piece = np.frombuffer(data, np.uint8, min(len(data) - start, SLICE_BYTES + match - 1), start)
        hashes = piece.astype(np.uint64) + np.uint64(1)
        for level, mixer in enumerate(MIXERS):
            hashes = hashes[:-(1 << level)] * np.uint64(mixer) + hashes[1 << level:]
            hashes ^= hashes >> np.uint64(29)
        least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
        width, reach = spacing(match), 1
        while reach < width:
            step = min(reach, width - reach)
            least, reach = np.minimum(least[:-step], least[step:]), reach + step
        chosen = (least[:len(piece) - match + 1] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        parts.append((chosen[first] + start, first + start, np.diff(first, append=len(chosen))))
    at, first, size = (np.concatenate(part) for part in zip(*parts, strict=True))
    return at, at - first, size


def suffix_array(rows: DataFrame, match: int = MATCH_BYTES) -> DataFrame:
    """The kept suffixes of ``row``, ``text``, each task's in order.

    ``key`` is a digest of the bytes that all windows of a suffix share from
    there on, which is what makes two suffixes match.
    """
    shared = match - spacing(match) + 1
    schema = f"key long, {WINDOWS}"

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in blocks(batch)):
            keys, found = [], []
            for row, text in zip(block["row"].to_pylist(), block["text"].cast(pa.binary()).to_pylist(), strict=True):
                if len(text) >= match:
                    at, before, size = kept_suffixes(text, match)
                    keys += [xxh64_intdigest(text[i:i + shared]) for i in at.tolist()]
                    found.append((np.full(len(at), row), at, before, size))
            if keys:
                yield _batch(schema, np.array(keys, np.uint64).view(np.int64), *map(np.concatenate, zip(*found, strict=True)))

    return rows.select("row", "text").mapInArrow(suffixes, schema).sortWithinPartitions("key")


@dataclass
class SuffixIndex:
    """A family of suffix arrays whose sizes, in batches, are different powers of two.

    ``levels`` lists their folders and sizes, the largest first. Each added
    batch leaves the keys it shares with itself or with earlier batches.
    """

    spark: SparkSession
    folder: str
    levels: list[tuple[str, int]] = field(default_factory=list)
    added: int = 0

    def add(self, batch: DataFrame) -> DataFrame:
        """Merge ``batch``, from :func:`suffix_array`, into the family; returns the ``key`` of every match it makes."""
        size, merged = 1, []
        while self.levels and self.levels[-1][1] == size:
            merged.append(self.levels.pop()[0])
            size *= 2
        older = [self.spark.read.parquet(path).withColumn("is_new", F.lit(False)) for path in merged]
        scanned = [self.spark.read.parquet(path).withColumn("is_new", F.lit(False)) for path, _ in self.levels]
        path = f"{self.folder}/level-{self.added}"
        if older:
            arrived = f"{self.folder}/batch-{self.added}"
            batch.write.parquet(arrived)
            batch = self.spark.read.parquet(arrived)
            merged.append(arrived)
            whole = batch
            for level in older:
                whole = whole.unionByName(level.drop("is_new"))
            whole.sortWithinPartitions("key").write.parquet(path)
        else:
            batch.write.parquet(path)
            batch = self.spark.read.parquet(path)
        keys = batch.select("key", F.lit(True).alias("is_new"))
        for level in older + scanned:
            keys = keys.unionByName(level.select("key", "is_new"))
        matches = f"{self.folder}/matches-{self.added}"
        keys.groupBy("key").agg(F.count("*").alias("n"), F.max("is_new").alias("is_new")).where("n > 1 AND is_new").select(
            "key").write.parquet(matches)
        for old in merged:  # written by this index, and now part of the new level
            file_system(self.spark, old).delete(self.spark._jvm.org.apache.hadoop.fs.Path(old), True)
        self.levels.append((path, size))
        self.added += 1
        return self.spark.read.parquet(matches)

    def suffixes(self) -> DataFrame:
        """The suffixes of all levels."""
        return self.spark.read.parquet(*[path for path, _ in self.levels])


def find_repeats(docs: DataFrame, match: int = MATCH_BYTES, batches: int = BATCHES) -> DataFrame:
    """``doc_id``, ``text``, ``spans`` and ``kept`` (binary) of every row of ``docs``.

    ``spans`` lists, in order, the longest stretches of bytes covered by strings
    of ``match`` bytes that start anywhere else too, in the same text or another;
    ``kept`` is the text without them. Both judge the text as given. Matches never
    cross texts. A null text counts as empty; repeated rows repeat each other.

    ``docs`` is read several times and must return the same rows in the same
    order each time, as files do. Checkpoint the result of a shuffle first.
    """
    if spacing(match) + GRAM_BYTES > match + 1:
        raise ValueError("match is too short for the grams that choose suffixes")
    spark = docs.sparkSession
    folder = work_dir(spark, "repeats")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    index = SuffixIndex(spark, folder)
    shared = None
    for number in range(batches):
        found = index.add(suffix_array(rows.where(F.col("row") % batches == number), match))
        shared = found if shared is None else shared.unionByName(found)
    sought = index.suffixes().join(shared, "key", "left_semi").select("row", "at", "before", "size", F.lit(True).alias("alone"))
    spans = None
    for block in (spacing(match), BLOCK_WINDOWS, 1):
        # Equal blocks answer for all their windows at once. Unequal ones with a common core are cut into smaller blocks.
        found = f"{folder}/blocks-{block}"
        _blocks(rows, _by_partition(sought, f"{found}-sought"), match, block).write.parquet(found)
        blocks_found = spark.read.parquet(found)
        classes = blocks_found.groupBy("core", "whole").agg(F.count("*").alias("n"), F.min(
            F.struct("row", "at", "before", "size")).alias("one"), F.min("alone").alias("alone"))
        equal = blocks_found.where("alone").join(classes.where("n > 1"), ["core", "whole"], "left_semi").select(
            "row", (F.col("at") - F.col("before")).alias("first"),
            (F.col("at") - F.col("before") + F.col("size") + (match - 1)).alias("end"))
        spans = equal if spans is None else spans.unionByName(equal)
        mixed = classes.groupBy("core").agg(F.min("whole").alias("low"), F.max("whole").alias("high")).where("low < high")
        sought = classes.join(mixed, "core", "left_semi").select("one.*", F.expr("alone AND n = 1").alias("alone"))
    return _cut(rows, _by_partition(spans, f"{folder}/spans"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the bytes and stretches that repeat passages of 200 bytes, and a digest of what remains."""
    found = find_repeats(read_table(spark, data_dir, "documents"))
    n_bytes = F.octet_length("text").cast("long")
    return found.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def _by_partition(found: DataFrame, folder: str) -> str:
    """Write rows about texts by the partition that their texts are read in, which is in the upper bits of ``row``."""
    found.withColumn("part", F.shiftright("row", 33)).repartition("part").sortWithinPartitions("part", "row").write.partitionBy(
        "part").parquet(folder)
    path = file_system(found.sparkSession, folder).makeQualified(found.sparkSession._jvm.org.apache.hadoop.fs.Path(folder))
    return path.toString().replace("file:/", "file:///", 1) if path.toString().startswith("file:/") else path.toString()


def _batch(schema: str, *columns: np.ndarray) -> pa.RecordBatch:
    """A record batch of integer or boolean columns, typed as in ``schema``."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_()}
    names = [column.split() for column in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(column, kinds[kind]) for column, (_, kind) in zip(columns, names, strict=True)],
                                      [name for name, _ in names])


def _with_found(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[tuple[pa.RecordBatch, dict, np.ndarray, np.ndarray]]:
    """Blocks of texts, what ``folder`` has about their partition, and from where to where each text's part reaches."""
    columns: dict[str, np.ndarray] = {}
    for block in (block for batch in batches for block in blocks(batch)):
        numbers = block["row"].to_numpy()
        if not columns:
            store, top = fs.FileSystem.from_uri(folder)
            path = f"{top}/part={numbers[0] >> 33}"
            columns = {"row": np.empty(0, np.int64)}
            if store.get_file_info(path).type == fs.FileType.Directory:
                table = ds.dataset(path, filesystem=store, format="parquet").to_table().sort_by("row")
                columns = {name: table[name].to_numpy() for name in table.column_names}
        yield block, columns, np.searchsorted(columns["row"], numbers), np.searchsorted(columns["row"], numbers, "right")


def _blocks(rows: DataFrame, folder: str, match: int, most: int) -> DataFrame:
    """Cut the windows listed in ``folder`` into blocks of at most ``most``, by their distance from their suffix.

    ``whole`` is a digest of the string that a block covers, ``core`` one of
    the bytes that all windows of a full block share.
    """
    schema = f"core long, whole long, {WINDOWS}, alone boolean"

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, found, starts, ends in _with_found(batches, folder):
            cores, wholes, parts = [], [], []
            for i in np.flatnonzero(ends > starts).tolist():
                text = bytes(block["text"][i].as_buffer())
                own = {name: column[starts[i]:ends[i]] for name, column in found.items()}
                low, high = (own["before"] - own["size"] + 1) // most, own["before"] // most
                n = high - low + 1
                of = np.repeat(np.arange(len(n)), n)
                number = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - low, n)
                at, before = own["at"][of], np.minimum(own["before"][of], number * most + most - 1)
                size = before - np.maximum((own["before"] - own["size"] + 1)[of], number * most) + 1
                first, core = at - before, at - number * most
                wholes += [xxh64_intdigest(text[a:b]) for a, b in zip(first.tolist(), (first + size + match - 1).tolist(), strict=True)]
                cores += [xxh64_intdigest(text[a:a + match - most + 1], 1) for a in core.tolist()]
                parts.append((own["row"][of], at, before, size, own["alone"][of]))
            if parts:
                yield _batch(schema, np.array(cores, np.uint64).view(np.int64), np.array(wholes, np.uint64).view(np.int64),
                             *map(np.concatenate, zip(*parts, strict=True)))

    return rows.select("row", "text").mapInArrow(digests, schema)


def _cut(rows: DataFrame, folder: str) -> DataFrame:
    """Join touching spans of each text and cut them out."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, found, starts, ends in _with_found(batches, folder):
            spans, kept = [], []
            for i, text in enumerate(block["text"].cast(pa.binary()).to_pylist()):
                own: list[list[int]] = []
                if ends[i] > starts[i]:
                    for first, end in sorted(zip(*(found[name][starts[i]:ends[i]].tolist() for name in ("first", "end")), strict=True)):
                        if own and first <= own[-1][1]:
                            own[-1][1] = max(own[-1][1], end)
                        else:
                            own.append([first, end])
                edges = [0, *(edge for span in own for edge in span), len(text)]
                kept.append(b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)]))
                spans.append([{"first": a, "end": b} for a, b in own])
            yield pa.RecordBatch.from_arrays([block["doc_id"], block["text"], pa.array(spans, kind), pa.array(kept, pa.binary())],
                                             ["doc_id", "text", "spans", "kept"])

    kind = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
    added = StructType.fromDDL("text string, spans array<struct<first: bigint, end: bigint>>, kept binary")
    return rows.mapInArrow(cut, StructType([rows.schema["doc_id"], *added]))
