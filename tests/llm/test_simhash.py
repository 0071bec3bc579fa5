from __future__ import annotations

import random

import pytest
import xxhash

from quarry.llm.simhash import CROWDED_HOME, links, near_duplicates, simhash
from quarry.operators.components import components
from tests.llm.odd_rows import no_documents, odd_documents


def groups(nodes, edges):
    """Smallest member of each node's component, by repeated relabelling."""
    label = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = b"The cat  SAT on\nthe mat the cat sat"
    words = text.decode().lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash(text) % 2**64 == expected
    assert simhash(b"Two words") % 2**64 == xxhash.xxh64_intdigest("two words", 42)
    assert simhash(b" \n ") == 0


@pytest.mark.parametrize("max_bits", [0, 1, 2])
@pytest.mark.parametrize("crowd", [0, CROWDED_HOME + 300])
def test_links_connect_exactly_the_close_fingerprints(spark, max_bits, crowd):
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    prints = {rng.getrandbits(64) for _ in range(100)}
    prints |= {x ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for x in list(prints)}
    prints |= {x ^ (1 << rng.randrange(64)) for x in list(prints)[:80]}
    while len(prints) < 260 + crowd:  # many fingerprints around one value share its anchor
        prints.add(centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    signed = [x - 2**64 if x >= 2**63 else x for x in sorted(prints)]
    pairs = [(a, b) for i, a in enumerate(signed) for b in signed[i + 1:] if ((a ^ b) % 2**64).bit_count() <= max_bits]
    table = spark.createDataFrame([(x,) for x in signed], "fingerprint long")
    found = {r["node"]: r["root"] for r in components(links(table, max_bits)).collect()}
    expected = groups(signed, pairs)
    assert {x: found.get(x, x) for x in signed} == expected


def test_components_of_a_long_path_and_of_awkward_edges(spark):
    path = [(i, i + 1) for i in range(1, 200)]
    edges = path + [(500, 500), (7, 6), (7, 6), (300, 301), (None, 4)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 201)}, 300: 300, 301: 300}


def test_odd_rows_and_an_empty_table(spark):
    rows = near_duplicates(odd_documents(spark)).collect()
    by_id = {r["doc_id"]: r for r in rows}
    assert len(rows) == 11
    assert by_id[2]["component_id"] == 1
    assert {by_id[i]["component_id"] for i in (3, 4, 5)} == {3}
    assert by_id[4]["fingerprint"] == "0" * 16
    assert by_id[None]["component_id"] is None
    assert near_duplicates(no_documents(spark)).count() == 0
