"""WARC archives, written record by record and read back as a table of chunks.

A payload is never held whole while archives are read: it becomes rows of
record id and chunk number, each with the digest of the payload up to there.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quarry.session import work_dir
from quarry.sources.tables import read_table

CHUNK_BYTES = 1 << 20
MIN_SHARED_BYTES = 100
READERS = 10_000
CHUNKS = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("chunk_no", pa.int64()),
                    ("chunk", pa.binary()), ("bytes_so_far", pa.int64()), ("digest_so_far", pa.string()), ("last", pa.bool_())])


def mark_revisits(pages: DataFrame, min_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """``page_id``, ``url``, ``payload``, its ``digest`` and, for a repeated payload, the page it ``refers_to``.

    Of equal payloads of ``min_bytes`` or more, the one with the smallest page
    id is kept and the others refer to it. A null page counts as empty. A page
    without an id can repeat another one; if none of its copies has an id, they
    are all kept.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    shared = hashed.where(F.octet_length("payload") >= min_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    return hashed.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.expr("nullif(first_id, page_id)").alias("refers_to"))


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write one archive per task under ``folder`` and return the table of finished archives.

    ``records`` come from :func:`mark_revisits`. A task that is repeated writes
    a file of its own, and only files of successful tasks are listed.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, top = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{top}/archives")
        path, n = f"{top}/archives/{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz", 0
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for row in zip(*(batch[name] for name in ("page_id", "url", "payload", "digest", "refers_to")), strict=True):
                    _write_record(out, *(value.as_py() for value in row))
                    n += 1
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})

    records.mapInArrow(write, "path string, records long").write.mode("overwrite").parquet(f"{folder}/finished")
    return records.sparkSession.read.parquet(f"{folder}/finished").where("records > 0")


def read_chunks(archives: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The records of all listed archives as rows of at most ``chunk_bytes`` of payload.

    Every record has at least one row, an empty payload an empty one. A revisit
    stores no payload; its row has the length and digest of the page it repeats.
    Archives are spread over as many tasks as there are archives, up to
    ``READERS``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch["path"].to_pylist():
                with store.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as archive:
                    rows, held = [], 0
                    for values in _record_chunks(archive, chunk_bytes):
                        row = dict(zip(CHUNKS.names, values, strict=True))
                        rows.append(row)
                        held += len(row["chunk"]) + 200
                        if held >= 4 * chunk_bytes:
                            yield pa.RecordBatch.from_pylist(rows, CHUNKS)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, CHUNKS)

    # A partition count that is asked for is kept; the few bytes of the paths would else be merged into one task.
    return archives.select("path").repartition(max(1, min(archives.count(), READERS))).mapInArrow(read, from_arrow_schema(CHUNKS))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and report each record."""
    folder = work_dir(spark, "warc")
    folder = folder if "://" in folder else f"file://{folder.removeprefix('file:')}"
    archives = write_archives(mark_revisits(read_table(spark, data_dir, "pages")), folder)
    return read_chunks(archives, folder).where("last").select(
        "page_id", F.col("bytes_so_far").alias("payload_bytes"), F.col("digest_so_far").alias("payload_digest"),
        "record_type", "refers_to")


def _write_record(out, page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> None:
    revisit = refers_to is not None
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Target-URI": "" if url is None else " ".join(url.split()),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Length": "0" if revisit else str(len(payload)),
    }
    if revisit:
        headers |= {"WARC-Refers-To": _record_id(refers_to), "WARC-Profile":
                    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    "X-Payload-Length": str(len(payload))}
    with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=4, mtime=0) as member:
        member.write(("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n").encode())
        if not revisit:
            for at in range(0, len(payload), CHUNK_BYTES):
                member.write(payload[at:at + CHUNK_BYTES])
        member.write(b"\r\n\r\n")


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str) -> int | None:
    return int(record_id[10:-1]) if len(record_id) > 11 else None


def _record_chunks(archive, chunk_bytes: int) -> Iterator[tuple]:
    while archive.readline():  # the version line
        headers = {}
        while (line := archive.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        page_id = _page_id(headers["WARC-Record-ID"])
        if headers["WARC-Type"] == "revisit":
            yield (page_id, "revisit", _page_id(headers["WARC-Refers-To"]), 0, b"",
                   int(headers["X-Payload-Length"]), headers["WARC-Payload-Digest"][7:], True)
        else:
            size, done, number, digest = int(headers["Content-Length"]), 0, 0, hashlib.sha256()
            while True:
                chunk = archive.read(min(chunk_bytes, size - done))
                if len(chunk) < min(chunk_bytes, size - done):
                    raise EOFError(f"record {page_id} ends early")
                digest.update(chunk)
                done += len(chunk)
                yield page_id, "response", None, number, chunk, done, digest.hexdigest(), done == size
                number += 1
                if done == size:
                    break
        archive.read(4)
