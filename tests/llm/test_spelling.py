from __future__ import annotations

import random
from collections import Counter

from quarry.llm.spelling import near_pairs, variants
from tests.llm.odd_rows import no_documents, odd_documents


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def invented_words(seed, n):
    """Words of few letters, so that bigrams repeat within words and many words are alike."""
    rng = random.Random(seed)
    words = {"".join(rng.choice("abé" if rng.random() < .8 else "abcdefÿ") for _ in range(rng.randrange(6, 11))) for _ in range(n)}
    return sorted(words)


def test_pairs_equal_those_of_comparing_all_words(spark):
    words = invented_words(3, 1500)
    found = near_pairs(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    expected = {(a, b) for a in words for b in words if one_edit(a, b)}
    assert len(found) == len(expected) > 200
    assert {(r["a"], r["b"]) for r in found} == expected


def test_forms_and_roots(spark):
    rng = random.Random(8)
    counts = Counter({word: rng.choice([3, 5, 6, 30, 31, 160, 900]) for word in invented_words(4, 400)})
    counts |= {"keepers": 900, "keeperst": 160, "keeperstu": 30}  # a chain of forms
    texts = [(i, " ".join(f"{w.upper() if w.isascii() and i % 2 else w}," for w, n in counts.items() for _ in range(n)))
             for i in range(2)]
    n = {word: 2 * k for word, k in counts.items() if 2 * k >= 5}
    near = {a: [b for b in n if one_edit(a, b)] for a in n}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-n[other], other), default=None)
        form[word] = best if best and n[best] >= 5 * n[word] else None
    rows = variants(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"]) for r in rows} == {
        w: (n[w], len(near[w]), form[w], n.get(form[w])) for w in n}
    chained = 0
    for r in rows:
        end, steps = r["word"], 0
        while form[end]:
            end, steps = form[end], steps + 1
        assert r["root"] == end
        chained += steps > 1
    assert chained


def test_odd_rows_and_an_empty_table(spark):
    rows = variants(odd_documents(spark), min_length=4).collect()
    assert [(r["word"], r["n"], r["form"], r["root"], r["n_near"]) for r in rows] == [("long", 30_000, None, "long", 0)]
    assert variants(no_documents(spark)).count() == 0
