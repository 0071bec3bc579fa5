from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from quarry.llm import warc

PAGES = "page_id long, url string, html string"


def test_archives_return_every_payload_in_chunks(spark, tmp_path):
    long, shared = "é<p>\r\n\r\nWARC/1.1\r\n" * 5000, "x" * 100
    html = {1: long, 2: shared, 3: "short", 4: "short", 5: None, 6: "", 7: shared, 8: shared + "y", 9: long}
    pages = spark.createDataFrame([(i, None if i == 1 else "http://a.example/ b", text) for i, text in html.items()], PAGES)
    folder = f"file://{tmp_path}"
    archives = warc.write_archives(warc.mark_revisits(pages), folder)
    rows = warc.read_chunks(archives, folder, chunk_bytes=1000).orderBy("page_id", "chunk_no").collect()
    for page_id, text in html.items():
        own = [r for r in rows if r["page_id"] == page_id]
        payload = (text or "").encode()
        assert (own[-1]["bytes_so_far"], own[-1]["digest_so_far"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert [r["last"] for r in own] == [False] * (len(own) - 1) + [True]
        assert own[0]["refers_to"] == {7: 2, 9: 1}.get(page_id)
        if page_id not in (7, 9):
            assert b"".join(r["chunk"] for r in own) == payload and all(len(r["chunk"]) <= 1000 for r in own)


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], PAGES)
    folder = f"file://{tmp_path}"
    assert warc.read_chunks(warc.write_archives(warc.mark_revisits(pages), folder), folder).count() == 0


def test_large_and_missing_ids_and_many_readers(spark, tmp_path):
    text, far = "x" * 200, 2**60 + 1
    rows = [(far, "", text), (far + 1, "", text), (None, "", text), (None, "", "y" * 200), *((i, "", str(i) * 200) for i in range(40))]
    folder = f"file://{tmp_path}"
    archives = warc.write_archives(warc.mark_revisits(spark.createDataFrame(rows, PAGES)).repartition(8), folder)
    chunks = warc.read_chunks(archives, folder)
    found = {(r["page_id"], r["record_type"], r["refers_to"]) for r in chunks.collect()}
    assert found == {(far, "response", None), (far + 1, "revisit", far), (None, "revisit", far), (None, "response", None),
                     *((i, "response", None) for i in range(40))}
    assert archives.count() > 2
    assert chunks.select(F.spark_partition_id()).distinct().count() > 1


def test_report_of_archived_pages(spark, sf0001):
    pages = [(r["page_id"], (r["html"] or "").encode()) for r in spark.read.parquet(f"{sf0001}/pages.parquet").collect()]
    first = {}
    for page_id, payload in sorted(pages):
        first.setdefault(payload, page_id)
    expected = {}
    for page_id, payload in pages:
        revisit = len(payload) >= 100 and first[payload] != page_id
        expected[page_id] = (len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response",
                             first[payload] if revisit else None)
    assert {r["page_id"]: tuple(r)[1:] for r in warc.archived_pages(spark, sf0001).collect()} == expected
