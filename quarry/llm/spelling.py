"""Spelling variants: words one edit apart, found through pivotal grams.

Every word picks two disjoint bigrams among its rarest. One edit can spoil only
one of them, so the other one stands in each word that is one edit away, and
among that word's own rarest bigrams, or else the same holds with the words
swapped. The edit lies on one side of the kept bigram, so it has the same place
from the start or from the end of both words, and the letters up to there agree.
Few words share a rare bigram that way, so few pairs have to be compared.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from xxhash import xxh64_intdigest

from quarry.session import checkpoint_root

LETTERS = "A-Za-zÀ-ÿ"
BLANKED = bytes(code if 65 <= code <= 90 or 97 <= code <= 122 or code >= 0xC0 else 32 for code in range(256))
RARE_GRAMS = 3  # for bigrams and one edit: one more than the grams that an edit can spoil
HELD_WORDS = 100_000
KEYS = "held array<long>, sought array<long>, letters long"


def words_of(text: str) -> list[str]:
    """Runs of basic and accented Latin letters, with A-Z in lower case."""
    return text.encode("latin-1", "replace").lower().translate(BLANKED).decode("latin-1").split()


def word_counts(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n``, its number in all texts, of words with enough letters and occurrences.

    Tasks add up their texts' words before anything is shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update(words_of(text.as_py()))
                if len(held) > HELD_WORDS:
                    yield rows(held)
                    held.clear()
        yield rows(held)

    def rows(held: Counter[str]) -> pa.RecordBatch:
        long = [(word, n) for word, n in held.items() if len(word) >= min_length]
        return pa.RecordBatch.from_pydict({"word": pa.array([word for word, _ in long], pa.string()),
                                           "n": pa.array([n for _, n in long], pa.int64())})

    counted = docs.where("text IS NOT NULL").select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def gram_ranks(words: DataFrame) -> dict[str, int]:
    """All bigrams of ``words``, numbered from the rarest on.

    Words have 90 different letters, so there are at most 8,100.
    """
    grams = words.select(F.explode(F.transform(
        F.sequence(F.lit(1), F.char_length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))).alias("gram"))
    counts = grams.groupBy("gram").count().collect()
    return {r["gram"]: i for i, r in enumerate(sorted(counts, key=lambda r: (r["count"], r["gram"])))}


def marks(word: str, ranks: dict[str, int]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """The rarest bigrams of a word, and two disjoint ones among them with the smallest sum of ranks.

    Bigrams are ``(rank, place)``. Those as rare as the last one taken are taken too.
    """
    grams = sorted((ranks[word[i:i + 2]], i) for i in range(len(word) - 1))
    last = grams[RARE_GRAMS - 1][0]
    prefix = sorted((gram for gram in grams if gram[0] <= last), key=lambda gram: gram[1])
    best: list[tuple[int, int]] = []
    alone = [prefix[0]]  # the rarest gram up to each gram of the prefix
    for at, gram in enumerate(prefix[1:], 1):
        before = at - 1 if prefix[at - 1][1] < gram[1] - 1 else at - 2
        if before >= 0 and (not best or alone[before][0] + gram[0] < best[0][0] + best[1][0]):
            best = [alone[before], gram]
        alone.append(min(alone[-1], gram))
    return prefix, best


def side_keys(word: str, grams: list[tuple[int, int]]) -> list[int]:
    """For each gram, a digest of the word up to its end and one of the word from its start on."""
    encoded = word.encode("utf-16-le")  # two bytes a letter
    return [key - 2**63 for _, place in grams for key in (xxh64_intdigest(encoded[:2 * place + 4], 0),
                                                          xxh64_intdigest(encoded[2 * place:], 1))]


def letter_parity(word: str) -> int:
    """A bit per letter, set if the word has an odd number of them. One edit changes at most two bits."""
    bits = 0
    for letter in word:
        bits ^= 1 << ord(letter) % 63
    return bits


def near_pairs(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of different ``words`` with one letter inserted, deleted or replaced, in both directions.

    ``word`` must be unique and have four letters or more.
    """
    ranks = gram_ranks(words)

    @pandas_udf(KEYS)
    def keys_of(column: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([[*(side_keys(word, part) for part in marks(word, ranks)), letter_parity(word)] for word in column],
                            columns=["held", "sought", "letters"])

    keyed = words.select("word", F.char_length("word").alias("length"), keys_of("word").alias("keys")).checkpoint()
    near_lengths = F.explode(F.array(F.col("length") - 1, F.col("length"), F.col("length") + 1))
    sought = keyed.select(F.col("word").alias("a"), F.col("keys.letters").alias("a_letters"), near_lengths.alias("length"),
                          "keys.sought").withColumn("key", F.explode("sought")).drop("sought")
    held = keyed.select(F.col("word").alias("b"), F.col("keys.letters").alias("b_letters"), "length",
                        F.explode("keys.held").alias("key"))
    alike = F.bit_count(F.col("a_letters").bitwiseXOR(F.col("b_letters"))) <= 2  # spares most pairs the full comparison
    found = sought.join(held, ["key", "length"]).where(
        alike & (F.col("a") != F.col("b")) & (F.levenshtein("a", "b", 1) == 1))
    both = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    return found.select(F.explode(both).alias("pair")).select("pair.a", "pair.b").distinct()


def variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The words of all texts with their likely correct forms.

    ``word``, its count ``n``, ``n_near`` (words one edit away), ``form``: the
    most frequent of these if it occurs at least ``ratio`` times as often (of
    equal ones the first in code-point order), its count ``form_n``, and
    ``root``: where the chain of forms ends, the word itself if it has none.
    Null, empty and blank texts have no words; repeated rows count each. Other
    columns aren't read.
    """
    if min_length < 4 or ratio < 2:
        raise ValueError("min_length must be 4 or more and ratio 2 or more")
    checkpoint_root(docs.sparkSession)
    words = word_counts(docs, min_length, min_count).checkpoint()
    near = near_pairs(words).join(words.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b")
    best = near.groupBy(F.col("a").alias("word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("n"), F.col("b").alias("form"))).alias("best"))
    formed = words.join(best, "word", "left").withColumn("has_form", -F.col("best.n") >= ratio * F.col("n")).select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(F.col("has_form"), F.col("best.form")).alias("form"),
        F.when(F.col("has_form"), -F.col("best.n")).alias("form_n")).checkpoint()
    roots = _chain_ends(formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def _chain_ends(steps: DataFrame) -> DataFrame:
    """Follow ``root`` from word to word. Each round doubles the steps taken; counts grow by the ratio with each step."""
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if onward.join(steps, "root", "left_semi").isEmpty():
            return steps
        steps = steps.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
