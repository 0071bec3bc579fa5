from __future__ import annotations

from collections import Counter

from quarry.llm.sharding import numbered_copies, shuffle_into_shards
from tests.llm.odd_rows import no_documents, odd_documents


def test_shards_are_even_gapless_and_whole(spark, tmp_path):
    docs = odd_documents(spark).withColumnRenamed("part", "shard")
    rows = shuffle_into_shards(docs, str(tmp_path / "a"), shards=4, bucket_bytes=200).collect()
    assert Counter((r["doc_id"], r["text"]) for r in rows) == Counter((r["doc_id"], r["text"]) for r in docs.collect())
    slots = {shard: sorted(r["slot"] for r in rows if r["shard"] == shard) for shard in range(4)}
    assert all(found == list(range(len(found))) and len(found) in (2, 3) for found in slots.values())
    order = [r["doc_id"] for r in sorted(rows, key=lambda r: (r["shard"], r["slot"]))]
    again = shuffle_into_shards(docs.repartition(3), str(tmp_path / "b"), shards=4, bucket_bytes=200).collect()
    assert order == [r["doc_id"] for r in sorted(again, key=lambda r: (r["shard"], r["slot"]))]
    assert order != [r["doc_id"] for r in docs.collect()]


def test_no_documents(spark, tmp_path):
    assert shuffle_into_shards(no_documents(spark), str(tmp_path)).count() == 0


def test_repeated_rows_are_spread_and_kept(spark, tmp_path):
    rows = [(1, "copied")] * 2500 + [(None, None)] * 900 + [(i, f"text {i}") for i in range(2, 300)] + [(5, "text 5")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    copies = Counter((r["record"]["doc_id"], r["copy"]) for r in numbered_copies(docs, 2000).collect())
    assert all(copies[1, number] == 1 for number in range(2500)) and copies[None, 0] == 1 and copies[5, 0] == 2
    found = shuffle_into_shards(docs, str(tmp_path), shards=4, bucket_bytes=2000).collect()
    assert Counter((r["doc_id"], r["text"]) for r in found) == Counter(rows)
    share = Counter(r["shard"] for r in found if r["doc_id"] == 1)
    assert len(share) == 4 and max(share.values()) < 1000
