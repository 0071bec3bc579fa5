"""Quality rules kept as a ledger: measure once, judge as often as needed.

Every rule runs once per document. The ledger stores the measurements and one
bit per failed rule, so a policy is only a bit mask: changing it, comparing two
versions or asking what a single rule costs never reads a text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import bind, words
from quarry.session import work_dir
from quarry.sources.tables import read_table

WINDOW = 5

#: Rules in the order of their bits. New rules go to the end, so stored ledgers stay readable.
RULES = {
    "few_words": lambda m: m["n_words"] < 10,
    "repeated_words": lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "repeated_lines": lambda m: 10 * m["n_dup_lines"] > 3 * m["n_lines"],
    "word_length": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 15 * m["n_words"]),
    "capitals": lambda m: 2 * m["n_capitals"] > m["word_chars"],
}

#: A policy version names the rules that reject a document. Repeated lines are measured but reject
#: nothing: most texts that fail only that rule are good ones with a refrain or a footer.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "word_length", "capitals"),
}
CURRENT_POLICY = "v1"


def measurements(text: Column) -> Column:
    """Struct of counts over a whole text; a null text counts as empty.

    ``n_repeat_words`` counts the words inside five-word windows that occur at
    least twice in the text. Windows are compared by 64-bit hashes.
    """
    text = F.coalesce(text, F.lit(""))

    def measure(found: Column) -> Column:
        return bind(F.array_join(found, ""), lambda solid: F.struct(
            F.size(found).cast("long").alias("n_words"),
            F.char_length(solid).cast("long").alias("word_chars"),
            F.regexp_count(solid, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.regexp_count(solid, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
            _repeat_words(found).cast("long").alias("n_repeat_words"),
            bind(F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \x09-\x0D]")), lambda lines: F.struct(
                F.size(lines).cast("long").alias("n"),
                (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup"))).alias("lines")))

    return bind(bind(words(text), measure), lambda m: F.struct(
        *[m[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_capitals", "n_repeat_words")],
        m["lines"]["n"].alias("n_lines"), m["lines"]["n_dup"].alias("n_dup_lines")))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Add ``measured`` and ``failed_rules``, one bit per rule of :data:`RULES`, to each row of ``docs``.

    Repeated rows get equal entries. Columns of these two names are replaced.
    """
    measured = docs.withColumn("measured", measurements(F.col("text")))
    bits = F.lit(0).cast("long")
    for position, fails in enumerate(RULES.values()):
        bits = bits.bitwiseOR(F.when(fails(F.col("measured")), F.lit(1 << position)).otherwise(0).cast("long"))
    return measured.withColumn("failed_rules", bits)


def policy_mask(policy: str) -> int:
    """The bits of the rules that ``policy`` applies."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def ablations(ledger: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """For each rule of ``policy``: documents that fail it, and those that only it rejects.

    Rows are first counted per distinct bit pattern, so what is compared with
    each rule is bounded by the number of patterns. Without documents every
    rule has zero counts.
    """
    mask = policy_mask(policy)
    patterns = ledger.groupBy("failed_rules").agg(F.count("*").alias("n"))
    failed = F.col("failed_rules").bitwiseAND(F.lit(mask).cast("long"))
    tallies = []
    for position, rule in enumerate(RULES):
        if mask >> position & 1:
            bit = F.lit(1 << position).cast("long")
            tallies.append(F.struct(
                F.lit(rule).alias("rule"),
                F.coalesce(F.sum(F.when(failed.bitwiseAND(bit) != 0, F.col("n"))), F.lit(0)).alias("failing"),
                F.coalesce(F.sum(F.when(failed == bit, F.col("n"))), F.lit(0)).alias("only_this_rule")))
    return patterns.agg(F.array(*tallies).alias("tallies")).select(F.inline("tallies"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict for every document.

    The ledger is written to the shared work folder, with the ablations of each
    policy beside it. Verdicts and ablations are read from the written ledger.
    """
    folder = work_dir(spark, "quality-rules")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rule_ledger(docs).select("doc_id", "measured", "failed_rules").write.parquet(f"{folder}/ledger")
    ledger = spark.read.parquet(f"{folder}/ledger")
    for policy in POLICIES:
        ablations(ledger, policy).write.parquet(f"{folder}/ablations/policy={policy}")
    m = F.col("measured")
    return ledger.select(
        "doc_id", m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"),
        m["n_symbols"].alias("n_symbols"), m["n_dup_lines"].alias("n_dup_lines"),
        m["n_repeat_words"].alias("n_repeat_words"), (~passes("base")).alias("base_failed"),
        passes(CURRENT_POLICY).alias("kept"), "failed_rules")


def _repeat_words(found: Column) -> Column:
    """Number of words covered by windows that occur twice or more."""
    hashes = F.transform(found, lambda word: F.xxhash64(word))
    windows = bind(hashes, lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - WINDOW),
        lambda at: F.xxhash64(*[F.get(h, at + step) for step in range(WINDOW)])))

    def covered(grams: Column) -> Column:
        ordered = F.sort_array(F.transform(grams, lambda gram, at: F.struct(gram.alias("gram"), at.alias("at"))))
        repeats = bind(ordered, lambda o: F.filter(o, lambda entry, place: (
            (entry["gram"] == F.get(o, place - 1)["gram"]) | (entry["gram"] == F.get(o, place + 1)["gram"]))))
        starts = F.sort_array(F.transform(repeats, lambda entry: entry["at"]))
        begin = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total"))
        return F.aggregate(starts, begin, lambda seen, at: F.struct(
            at.alias("last"), (seen["total"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("total")),
            lambda seen: seen["total"])

    counted = bind(windows, lambda grams: F.when(F.size(F.array_distinct(grams)) == F.size(grams), F.lit(0))
                   .otherwise(covered(grams)))
    return F.when(F.size(found) <= WINDOW, F.lit(0)).otherwise(counted)
