from __future__ import annotations

import random
from collections import Counter

import pytest

from quarry.llm.repeats import SuffixIndex, find_repeats, kept_suffixes, suffix_array
from quarry.session import work_dir
from tests.llm.odd_rows import no_documents, odd_documents


def repeated_spans(texts, match):
    """Stretches covered by strings that start more than once, from a count of all strings."""
    starts = Counter(text[i:i + match] for text in texts for i in range(len(text) - match + 1))
    found = []
    for text in texts:
        gone = bytearray(len(text) + 1)
        for i in range(len(text) - match + 1):
            if starts[text[i:i + match]] > 1:
                gone[i:i + match] = b"\1" * match
        edges = [i for i in range(len(text) + 1) if gone[i] != (gone[i - 1] if i else 0)]
        found.append(list(zip(edges[::2], edges[1::2], strict=True)))
    return found


def passages(rng, n):
    return ["".join(rng.choice("abcdé fgh\n") for _ in range(rng.randrange(20, 700))) for _ in range(n)]


@pytest.mark.parametrize(("match", "batches"), [(200, 4), (60, 5)])
def test_spans_equal_those_of_counting_all_strings(spark, match, batches):
    rng = random.Random(match)
    shared = passages(rng, 12)
    texts = []
    for number in range(150):
        parts = []
        for _ in range(rng.randrange(5)):
            part = rng.choice(shared) if rng.random() < .5 else passages(rng, 1)[0]
            start = rng.randrange(len(part))
            parts.append(part[start:] if rng.random() < .5 else part[:start] if rng.random() < .5 else part)
        texts.append("".join(parts))
    texts += [texts[3], texts[3], "ab" * 500, "x" * 777, "x" * match, None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5).checkpoint()
    rows = sorted(find_repeats(table, match, batches).collect(), key=lambda r: r["doc_id"])
    encoded = [(text or "").encode() for text in texts]
    expected = repeated_spans(encoded, match)
    assert [[tuple(span) for span in r["spans"]] for r in rows] == expected
    assert sum(map(len, expected)) > 50
    for r, text, spans in zip(rows, encoded, expected, strict=True):
        assert r["kept"] == b"".join(bytes([b]) for i, b in enumerate(text) if not any(a <= i < e for a, e in spans))


def test_levels_merge_like_the_digits_of_a_binary_number(spark):
    texts = spark.createDataFrame([(i, passages(random.Random(i % 6), 1)[0] * 2) for i in range(7)], "row long, text string")
    index = SuffixIndex(spark, work_dir(spark, "test-index"))
    matches = [index.add(suffix_array(texts.where(f"row = {i}"), 60)).count() for i in range(7)]
    assert [size for _, size in index.levels] == [4, 2, 1]
    assert index.suffixes().count() == suffix_array(texts, 60).count()
    assert matches[6] >= matches[0] > 0  # the last text is the first one again


def test_windows_are_divided_among_the_suffixes():
    text = passages(random.Random(1), 1)[0].encode() * 3
    at, before, size = kept_suffixes(text, 100)
    first = at - before
    assert first[0] == 0 and (first[1:] == first[:-1] + size[:-1]).all() and first[-1] + size[-1] == len(text) - 99
    assert (before >= size - 1).all() and (before < 62).all()


def test_odd_rows_and_an_empty_table(spark):
    rows = find_repeats(odd_documents(spark)).collect()
    by_id = {r["doc_id"]: r for r in rows}
    assert len(rows) == 11
    assert [tuple(span) for span in by_id[8]["spans"]] == [(0, 150_000)] and by_id[8]["kept"] == b""
    assert all(not by_id[i]["spans"] for i in (1, 2, 3, 4, 5, 6, 7, None))
    assert find_repeats(no_documents(spark)).count() == 0
