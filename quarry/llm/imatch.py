"""I-Match document fingerprints over randomised lexicons.

Very common terms say little about a document and very rare ones are often
slips, so only terms within a band of inverse document frequency count. Each of
several random subsets of that lexicon gives one hash of the document's sorted
terms; an edit leaves the hashes of the subsets that it doesn't touch alone.
The subsets come in several sizes, since a long text fills a subset with terms
that a short one leaves empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import bind, words

MIN_IDF = 2.3  # in at most a tenth of the documents
MAX_IDF = 7.0  # in at least one of eleven hundred
SUBSETS = 8
#: A term falls into one of the subsets of a size with probability SUBSETS / rate.
RATES = (8, 32, 128, 512)
SLOTS = 1 << 16


def terms(text: Column) -> Column:
    """32-bit hashes of a text's distinct lower-cased words."""
    return F.array_distinct(F.transform(words(F.lower(text)), lambda word: F.hash(word)))


def lexicon(docs: DataFrame, min_idf: float = MIN_IDF, max_idf: float = MAX_IDF) -> DataFrame:
    """Terms whose inverse document frequency ``ln(N / df)`` lies within the band.

    A term of the lexicon occurs in at least ``N / exp(max_idf)`` documents, so
    there are at most ``exp(max_idf)`` times as many terms as a document has on
    average, however many documents there are.
    """
    total = docs.count()
    counted = docs.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").count()
    return counted.where(F.log(F.lit(float(max(total, 1))) / F.col("count")).between(min_idf, max_idf)).select("term")


def lookup_table(kept: DataFrame) -> Column:
    """The terms of :func:`lexicon` as one constant: :data:`SLOTS` short lists, dealt by remainder.

    The lexicon's size is bounded, so every task can hold it. Looking a term up reads one list,
    and texts are matched with the lexicon where they lie, without a shuffle.
    """
    slots = kept.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("slot"), F.lit(None).cast("int").alias("term"))
    dealt = kept.select(F.pmod("term", F.lit(SLOTS)).alias("slot"), "term").unionByName(slots)
    lists = dealt.groupBy("slot").agg(F.array_join(F.collect_list("term").cast("array<string>"), ",").alias("terms"))
    ordered = F.sort_array(F.collect_list(F.struct("slot", "terms")))["terms"]
    return F.split(F.lit(lists.agg(F.array_join(ordered, ";")).first()[0]), ";")


def fingerprint(text: Column, table: Column) -> Column:
    """I-Match fingerprint of ``text``, with ``table`` from :func:`lookup_table`.

    A fingerprint is a string of eight hex digits per subset, dots where the
    text has no term of it. A text without any term of the lexicon is known by
    a hash of all its terms instead; null counts as empty. Equal texts have
    equal fingerprints.
    """
    def digits(known: Column, found: Column) -> Column:
        kept = F.filter(found, lambda term: F.find_in_set(
            term.cast("string"), F.get(known, F.pmod(term, F.lit(SLOTS)))) > 0)
        return bind(F.sort_array(kept), lambda own: F.when(
            F.size(own) > 0, F.concat(*[_hashes(own, rate) for rate in RATES])).otherwise(
            F.lpad(F.lower(F.hex(F.xxhash64(F.sort_array(found)))), 16, "0")))

    return bind(table, lambda known: bind(terms(text), lambda found: digits(known, found)))


def fingerprints(texts: DataFrame, kept: DataFrame) -> DataFrame:
    """Add ``fingerprint`` to every row of ``texts``, with ``kept`` from :func:`lexicon`.

    Repeated rows are kept. A column named ``fingerprint`` is replaced; all others pass through.
    """
    return texts.withColumn("fingerprint", fingerprint(F.col("text"), lookup_table(kept)))


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1.

    For each size of subset, the share of subsets that hash alike among those
    in which either text has a term; the largest share counts.
    """
    shares = []
    for size in range(len(RATES)):
        parts = [(F.substring(one, at, 8), F.substring(other, at, 8))
                 for at in range(size * SUBSETS * 8 + 1, (size + 1) * SUBSETS * 8, 8)]
        alike = sum((F.when((a == b) & (a != "........"), 1).otherwise(0) for a, b in parts), F.lit(0))
        filled = sum((F.when((a != "........") | (b != "........"), 1).otherwise(0) for a, b in parts), F.lit(0))
        shares.append(alike / F.greatest(filled, F.lit(3)))
    full = F.lit(len(RATES) * SUBSETS * 8)
    return F.when(one == other, 1.0).when(
        (F.char_length(one) == full) & (F.char_length(other) == full), F.greatest(*shares)).otherwise(0.0)


def _hashes(sorted_terms: Column, rate: int) -> Column:
    """Eight hex digits for each subset of one size, as one string."""
    drawn = F.filter(F.transform(sorted_terms, lambda term: F.struct(
        F.pmod(F.xxhash64(F.lit(rate), term), F.lit(rate)).alias("subset"), term.alias("term"))),
        lambda entry: entry["subset"] < SUBSETS)

    def per_subset(entries: Column) -> Column:
        def digits(subset: Column) -> Column:
            own = F.filter(entries, lambda entry: entry["subset"] == subset)
            return bind(own, lambda members: F.when(F.size(members) == 0, F.lit("........")).otherwise(
                F.substring(F.lpad(F.lower(F.hex(F.xxhash64(members))), 16, "0"), 1, 8)))
        return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), digits), "")

    return bind(drawn, per_subset)
