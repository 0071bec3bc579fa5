"""Packing documents into token sequences of fixed length: concatenate, then cut.

The first pass encodes each document once, stores its ids and its distance from
its partition's start. Sums over the partitions' totals turn that into an
offset in the whole corpus, and the second pass cuts at every multiple of the
sequence length. Only the last sequence can be short.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.bpe import byte_letters
from quarry.session import work_dir
from quarry.sources.tables import read_table

SEQUENCE_LENGTH = 4096
END_ID = 2
MEMO_BYTES = 128 << 20


#: Printable ASCII and the accented letters up to U+017F, without one whose lower case is two characters.
PLAIN = re.compile(r"[!-~À-ÖØ-öø-įı-ſ]*")
#: How the tokenizer's published pattern splits such a piece, once in lower case.
PLAIN_WORDS = re.compile(r"[a-zß-öø-ſ]+|'s|'t|'re|'ve|'m|'ll|'d|[0-9]|[^a-z0-9ß-öø-ſ]+")


class WordMemo:
    """Encodes blank-separated pieces of text with a tokenizer that never joins them, remembering each piece.

    Holds for lower-casing byte-level tokenizers that drop white space. Pieces
    in plain Latin letters are split into words, which many pieces share, and
    the words go straight to the tokenizer's merges. All other pieces, and those
    with a special token, take the tokenizer's whole way. The memory is emptied
    when it exceeds ``limit`` bytes.
    """

    def __init__(self, path: str, limit: int = MEMO_BYTES):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.special = re.compile("|".join(
            re.escape(t.content.lower()) for t in self.tokenizer.get_added_tokens_decoder().values()) or r"(?!)")
        self.limit, self.used, self.known, self.words = limit, 0, {}, {}

    def encode(self, text: bytes) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        pieces = text.split()
        if self.used > self.limit:
            self.used, self.known, self.words = 0, {}, {}
        known, unusual = self.known, []
        for piece in {piece for piece in pieces if piece not in known}:
            lower = piece.decode().lower()
            if PLAIN.fullmatch(piece.decode()) and not self.special.search(lower):
                self._remember(known, piece, b"".join([self._word(word) for word in PLAIN_WORDS.findall(lower)]))
            else:
                unusual.append(piece)
        if unusual:
            encoded = self.tokenizer.encode_batch([piece.decode() for piece in unusual], add_special_tokens=False)
            for piece, entry in zip(unusual, encoded, strict=True):
                self._remember(known, piece, np.array(entry.ids, "<u4").tobytes())
        return b"".join([known[piece] for piece in pieces])

    def _word(self, word: str) -> bytes:
        if word not in self.words:
            written = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
            ids = np.array([token.id for token in self.model.tokenize(written)], "<u4")
            self._remember(self.words, word, ids.tobytes())
        return self.words[word]

    def _remember(self, memory: dict, key: bytes | str, ids: bytes) -> None:
        memory[key] = ids
        self.used += len(key) + len(ids) + 150


@lru_cache(maxsize=1)
def _memo(tokenizer_path: str) -> WordMemo:
    """One memory per Python worker, which Spark reuses from task to task."""
    return WordMemo(tokenizer_path)


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian 32-bit), ``n_tokens``, and the tokens ``before`` it in partition ``part``."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        memo, end = _memo(tokenizer_path), np.array([end_id], "<u4").tobytes()
        part, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.iloc[at:at + 500]
                ids = [memo.encode(text) + end for text in rows["text"]]
                counts = np.array([len(entry) // 4 for entry in ids], np.int64)
                before = total + np.cumsum(counts) - counts
                total += int(counts.sum())
                yield pd.DataFrame({"doc_id": rows["doc_id"].array, "part": part, "before": before,
                                    "n_tokens": counts, "ids": ids})

    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    return texts.mapInPandas(encode, f"doc_id {dict(docs.dtypes)['doc_id']}, part int, before long, n_tokens long, ids binary")


def pack(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """Pieces of documents that fill sequences of ``length`` tokens without a gap.

    Every document ends with ``end_id``; a null or empty text is that id alone.
    A row is one piece: ``doc_id``, ``start`` (the document's tokens before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, and its
    place, ``sequence_id`` and ``offset``. Repeated rows are packed once each.
    """
    path = work_dir(docs.sparkSession, "packing")
    encode_documents(docs, tokenizer_path, end_id).write.mode("overwrite").parquet(f"{path}/encoded")
    encoded = docs.sparkSession.read.parquet(f"{path}/encoded")
    # One row per partition: the window and the broadcast are bounded by the partition count.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = encoded.groupBy("part").agg(F.sum("n_tokens").alias("total")).select(
        "part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("part_start"))
    placed = encoded.join(F.broadcast(offsets), "part").withColumn("first", F.col("part_start") + F.col("before"))
    last = F.col("first") + F.col("n_tokens")

    def cut(sequence):
        begin = F.greatest(sequence * length, F.col("first"))
        end = F.least((sequence + 1) * length, last)
        return F.struct(
            (begin - F.col("first")).alias("start"), (end - begin).alias("length"),
            F.substring("ids", ((begin - F.col("first")) * 4 + 1).cast("int"), ((end - begin) * 4).cast("int")).alias("ids"),
            F.col("n_tokens").alias("doc_tokens"), sequence.alias("sequence_id"), (begin % length).alias("offset"))

    windows = F.sequence(F.floor(F.col("first") / length), F.floor((last - 1) / length))
    return placed.select("doc_id", F.inline(F.transform(windows, cut)))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in the packed sequences, with a checksum of each piece's ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack(read_table(spark, data_dir, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
