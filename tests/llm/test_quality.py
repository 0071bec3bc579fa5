from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from quarry.llm import quality_model, quality_rules
from quarry.sources.tables import read_table
from tests.llm.odd_rows import TEXTS, no_documents, odd_documents


def counts(text):
    """The ledger's counts by plain loops over one text."""
    text = text or ""
    words = re.findall(r"[^ \x09-\x0d]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + step for i, window in enumerate(windows) if often[window] > 1 for step in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^ \x09-\x0d]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_measurements_match_plain_loops(spark, sf0001):
    docs = read_table(spark, sf0001, "documents").select("doc_id", "text")
    texts = [r["text"] for r in docs.collect()] + [text for _, text in TEXTS]
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    for row in quality_rules.rule_ledger(rows).select("text", "measured.*").collect():
        found = tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
        assert found == counts(row["text"])


def test_ablations_count_what_only_one_rule_rejects(spark):
    ledger = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,), (8,)], "failed_rules long")
    found = {r["rule"]: (r["failing"], r["only_this_rule"]) for r in quality_rules.ablations(ledger).collect()}
    assert found["few_words"] == (3, 2) and found["repeated_words"] == (1, 0) and found["symbols"] == (1, 1)
    assert "repeated_lines" not in found
    empty = quality_rules.ablations(quality_rules.rule_ledger(no_documents(spark))).collect()
    assert len(empty) == 5 and not any(r["failing"] for r in empty)


def test_the_ledger_and_its_ablations_are_written(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(quality_rules, "work_dir", lambda *_: str(tmp_path))
    judged = quality_rules.document_rules(spark, sf0001)
    ledger = spark.read.parquet(f"{tmp_path}/ledger")
    assert ledger.columns == ["doc_id", "measured", "failed_rules"] and ledger.count() == judged.count() > 0
    saved = spark.read.parquet(f"{tmp_path}/ablations")
    for policy, rules in quality_rules.POLICIES.items():
        found = saved.where(F.col("policy") == policy).drop("policy").collect()
        assert len(found) == len(rules) and sorted(found) == sorted(quality_rules.ablations(ledger, policy).collect())


def test_held_out_labels_are_predicted(spark, sf001):
    scored = quality_model.document_quality(spark, sf001)
    judged = scored.where("held_out").join(read_table(spark, sf001, "labels"), "doc_id")
    right = judged.agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0]
    assert right > 0.95


def test_scores_of_odd_rows_and_of_models_without_examples(spark):
    labels = spark.createDataFrame([(2, 1), (6, None)], "doc_id long, quality int")
    model = quality_model.fit_on(odd_documents(spark), labels)
    rows = quality_model.score_quality(odd_documents(spark), model).collect()
    assert len(rows) == 11 and all(0 <= r["score"] <= 1 for r in rows) and rows[0]["source"] == "web"
    model = quality_model.fit_on(no_documents(spark), labels)
    assert quality_model.score_quality(no_documents(spark), model).count() == 0


def test_tree_description_becomes_conjunctions():
    printed = "Tree\n  If (feature 1 <= 0.5)\n   Predict: 0.0\n  Else (feature 1 > 0.5)\n   If (feature 0 <= 2.0)\n    Predict: 1.0\n   Else (feature 0 > 2.0)\n    Predict: 0.0\n"
    assert quality_model.tree_paths(printed) == {
        ((1, True, 0.5),), ((1, False, 0.5),), ((0, True, 2.0), (1, False, 0.5)), ((0, False, 2.0), (1, False, 0.5))}
