"""Byte-level BPE encoding through a lexicon automaton, and decoding.

The corpus's most frequent words are compiled, with their ids, into a minimal
acyclic automaton that shares prefixes and suffixes. Executors map its file
into memory, so all Python workers of a machine share one copy. Words outside
the lexicon are merged by the tokenizer itself, which keeps every id exact.
"""

from __future__ import annotations

import os
import re
import struct
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, IntegerType, StructType
from tokenizers import Tokenizer, pre_tokenizers

from quarry.session import work_dir
from quarry.sources.tables import read_table

#: How byte-level BPE splits a text into words, as its published pattern has it.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same for texts without characters beyond U+017F, whose letters, digits and blanks can be listed.
LETTERS, DIGITS, BLANKS = "A-Za-zªµºÀ-ÖØ-öø-ſ", "0-9²³¹¼-¾", r"\t-\r \x85\xa0"
LATIN_WORDS = re.compile(f" ?[{LETTERS}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[{DIGITS}]+| ?[^{BLANKS}{LETTERS}{DIGITS}]+"
                         f"|[{BLANKS}]+(?![^{BLANKS}])|[{BLANKS}]+")
LATIN = re.compile(r"[\0-ſ]*")
LEXICON_WORDS = 65_536
#: A word of the lexicon occurs at least once in so many characters of the corpus.
LEXICON_SPACING = 8_000_000
BLOCK_BYTES = 1_000_000
COUNTED_WORDS = 100_000
MEMO_WORDS = 200_000


class Lexicon:
    """Looks up many words at once in a compiled lexicon file.

    Each transition carries the number of words that sort before those it leads
    to. Their sum along a word's path is the word's rank, which locates its ids.
    """

    def __init__(self, path: str):
        data = np.memmap(path, np.int64, "r")
        sizes = data[:4]
        at = 4 + np.concatenate([[0], np.cumsum([sizes[0]] * 3 + [sizes[1], sizes[2]])])
        self.keys, self.targets, self.skipped, self.offsets, self.ids = (data[a:b] for a, b in zip(at, at[1:], strict=False))
        self.longest = int(sizes[3])

    def ranks(self, words: list[bytes]) -> np.ndarray:
        """Rank of each word, or -1 for words that aren't in the lexicon."""
        found = np.full(len(words), -1, np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        letters = np.frombuffer(b"".join(words), np.uint8)
        left = np.flatnonzero((lengths <= self.longest) & (lengths > 0)) if len(self.keys) else np.array([], np.int64)
        state, rank = np.zeros(len(left), np.int64), np.zeros(len(left), np.int64)
        for step in range(self.longest):
            key = state * 256 + letters[starts[left] + step]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[at] == key
            left, at, rank = left[hit], at[hit], rank[hit] + self.skipped[at[hit]]
            target = self.targets[at]
            ended = lengths[left] == step + 1
            accepted = ended & (target % 2 == 1)
            found[left[accepted]] = rank[accepted]
            left, state, rank = left[~ended], target[~ended] // 2, rank[~ended]
            if not len(left):
                break
        return found


def compile_lexicon(entries: dict[bytes, list[int]]) -> bytes:
    """The automaton of the given words with their ids, as the file that :class:`Lexicon` maps.

    Words are added in order; a branch that can't grow any more is merged with
    an equal one built before, so common endings are stored once.
    """
    root: tuple[list, bool] = ([], False)
    states, targets, counts = {}, [], []

    def freeze(node) -> int:
        edges = tuple((letter, child if isinstance(child, int) else freeze(child)) for letter, child in node[0])
        shape = (edges, node[1])
        if shape not in states:
            states[shape] = len(targets)
            targets.append(shape)
            counts.append(node[1] + sum(counts[child] for _, child in edges))
        return states[shape]

    path, last = [root], b""
    for word in sorted(entries):
        common = len(os.path.commonprefix([word, last]))
        if common + 1 < len(path):
            letter, done = path[common][0][-1]
            path[common][0][-1] = (letter, freeze(done))
        del path[common + 1:]
        for at, letter in enumerate(word[common:], common + 1):
            node = ([], at == len(word))
            path[-1][0].append((letter, node))
            path.append(node)
        last = word
    top = freeze(root)
    names = {top: 0} | {state: i + 1 for i, state in enumerate(s for s in range(len(targets)) if s != top)}
    rows = []
    for state, (edges, final) in enumerate(targets):
        before = int(final)
        for letter, child in edges:
            rows.append((names[state] * 256 + letter, names[child] * 2 + targets[child][1], before))
            before += counts[child]
    table = np.array(sorted(rows), np.int64).reshape(-1, 3).T
    ids = [entries[word] for word in sorted(entries)]
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int64)
    flat = np.array([i for entry in ids for i in entry], np.int64)
    sizes = np.array([table.shape[1], len(offsets), len(flat), max(map(len, entries), default=0)], np.int64)
    return np.concatenate([sizes, *table, offsets, flat]).tobytes()


class Encoder:
    """Encodes texts exactly as the tokenizer does, with most words taken from a lexicon."""

    def __init__(self, tokenizer_path: str, lexicon_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.special = regex.compile("|".join(
            regex.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or r"(?!)")
        self.model, self.letters = self.tokenizer.model, byte_letters()
        self.lexicon = Lexicon(lexicon_path)
        self.split = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.same_split, self.other_split = set(map(chr, range(128))), set()
        self.known = self.lexicon.ids.astype("<i4").tobytes()
        self.seen: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        plain = [self._splits_alike(text) and not self.special.search(text) for text in texts]
        found = [split_words(text) if simple else [] for text, simple in zip(texts, plain, strict=True)]
        if len(self.seen) > MEMO_WORDS:
            self.seen = {}
        self._look_up(list(set().union(*found).difference(self.seen)))
        ids = self.seen.__getitem__
        return [b"".join(map(ids, words)) if simple else self._bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)
                for text, words, simple in zip(texts, found, plain, strict=True)]

    def _look_up(self, words: list[str]) -> None:
        """Remember the ids of distinct words, from the lexicon or merged."""
        ranks = self.lexicon.ranks([word.encode() for word in words])
        bounds = self.lexicon.offsets * 4
        ends = np.minimum(ranks + 1, len(bounds) - 1)
        for word, rank, begin, end in zip(words, ranks.tolist(), bounds[ranks].tolist(), bounds[ends].tolist(), strict=True):
            self.seen[word] = self.known[begin:end] if rank >= 0 else self._merge(word)

    def _merge(self, word: str) -> bytes:
        written = word.encode().decode("latin-1").translate(self.letters)
        return self._bytes([token.id for token in self.model.tokenize(written)])

    @staticmethod
    def _bytes(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}i", *ids)

    def _splits_alike(self, text: str) -> bool:
        """Whether all characters count as the same kind for :data:`WORDS` and the tokenizer.

        Their Unicode versions may differ; each character is compared once.
        """
        if LATIN.fullmatch(text):
            return True
        for char in set(text) - self.same_split:
            probe = f"a{char}1 {char}!"
            alike = [probe[a:b] for _, (a, b) in self.split.pre_tokenize_str(probe)] == WORDS.findall(probe)
            (self.same_split if alike else self.other_split).add(char)
        return self.other_split.isdisjoint(text) if self.other_split else True


def split_words(text: str) -> list[str]:
    """The words that byte-level BPE merges on their own; together they are the text."""
    return (LATIN_WORDS if LATIN.fullmatch(text) else WORDS).findall(text)


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each ``word`` occurs in all texts, as ``n``."""

    def rows(found: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": pa.array(found, pa.string()), "n": pa.array(found.values(), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(split_words(text.as_py()))
                if len(found) > COUNTED_WORDS:  # Spark adds up words that are sent several times
                    yield rows(found)
                    found = Counter()
        yield rows(found)

    return docs.where("text IS NOT NULL").select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


def share_lexicon(docs: DataFrame, tokenizer_path: str, size: int = LEXICON_WORDS) -> str:
    """Compile the ``size`` most frequent words and send the file to all executors; returns its name.

    Every partition sends its most frequent words to the driver. Rare words stay out
    of that, so all partitions together send fewer than :data:`LEXICON_SPACING` words.
    """
    spark = docs.sparkSession
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    common = word_counts(docs).where(F.col("n") >= chars / LEXICON_SPACING)
    frequent = [r["word"] for r in common.orderBy(F.desc("n"), "word").limit(size).collect()]
    encoded = Tokenizer.from_file(tokenizer_path).encode_batch(frequent, add_special_tokens=False)
    data = compile_lexicon({word.encode(): entry.ids for word, entry in zip(frequent, encoded, strict=True)})
    folder = work_dir(spark, "lexicon")
    name = f"{os.path.basename(folder)}.bin"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    out.write(data)
    out.close()
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


@lru_cache(maxsize=1)
def _encoder(tokenizer_path: str, lexicon_path: str) -> Encoder:
    return Encoder(tokenizer_path, lexicon_path)


def blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows into blocks with less than :data:`BLOCK_BYTES` of ``text`` after their first row."""
    ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(ends // BLOCK_BYTES)) + 1).tolist(), len(batch)]
    for start, end in zip(cuts, cuts[1:], strict=False):
        yield batch.slice(start, end - start)


def encode(docs: DataFrame, tokenizer_path: str, lexicon: str, with_decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row; a null or empty text has no ids.

    ``lexicon`` is a name from :func:`share_lexicon`. It affects speed, never the ids.
    ``with_decoded`` adds ``decoded``, as :func:`decode` does, from the ids while a task has them.
    """

    def ids_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path, SparkFiles.get(lexicon))
        for block in (block for batch in batches for block in blocks(batch)):
            found = encoder.encode(block["text"].to_pylist())
            ends = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
            columns = {"doc_id": block["doc_id"], "ids": ids}
            if with_decoded:
                columns["decoded"] = pa.array([text_of(np.frombuffer(entry, "<i4"), tokenizer_path) for entry in found], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    schema = StructType([rows.schema["doc_id"]]).add("ids", ArrayType(IntegerType()))
    return rows.mapInArrow(ids_of, schema.add("decoded", "string") if with_decoded else schema)


def byte_letters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable bytes are written as themselves and the others, in order, as the
    characters from code point 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + i) for i, byte in enumerate(others)}


@lru_cache(maxsize=1)
def token_bytes(tokenizer_path: str) -> list[bytes]:
    """The bytes that each id stands for."""
    letters = {letter: byte for byte, letter in byte_letters().items()}
    tokenizer = Tokenizer.from_file(tokenizer_path)
    names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    return [bytes(letters[c] for c in name) if all(c in letters for c in name) else name.encode() for name in names]


def text_of(ids: np.ndarray, tokenizer_path: str) -> str:
    """The text that ids stand for; bytes that aren't UTF-8 become U+FFFD."""
    table = token_bytes(tokenizer_path)
    return b"".join([table[i] for i in ids.tolist()]).decode("utf-8", "replace")


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the text that ``ids`` stand for; null for null ids."""

    @pandas_udf("string")
    def texts(ids: pd.Series) -> pd.Series:
        return pd.Series([None if entry is None else text_of(entry, tokenizer_path) for entry in ids], dtype=object)

    return encoded.withColumn("decoded", texts("ids"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; returns digests of its ids and of the decoded text."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    both = encode(docs, tokenizer, share_lexicon(docs, tokenizer), with_decoded=True)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
