"""Web pages in WARC archives that hold every payload once.

Of the pages with equal payloads one is written as a ``response`` record; the
others become ``revisit`` records that name it and carry no payload. Which one
is settled on headers alone, grouped by payload digest. The files are written by
the tasks that hold the pages, each record a gzip member of its own, and an index
names those of committed tasks.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provenant.llm.texts import map_batches, table
from provenant.runtime import materialize, run_dir
from provenant.sources.folder import open_store

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Payload bytes handed back to Spark at once.
READ_BYTES = 8 << 20

RECORDS = "page_id long, record_type string, payload_digest string, refers_to long, payload binary"


def record_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(uri: str) -> int | None:
    number = uri.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, original: int | None, revisit: bool, date: str) -> bytes:
    """One WARC/1.1 record with fresh headers, compressed."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    # Control characters and spaces would end a header early.
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "urn:page:unknown")
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {record_uri(page_id)}",
        f"WARC-Target-URI: {target}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        *([f"WARC-Refers-To: {record_uri(original)}", f"WARC-Profile: {PROFILE}"] if revisit else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return gzip.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files under ``folder``; returns the index of files.

    ``folder`` must be on storage that all executors share. The page with the
    largest page_id of equal payloads is the response; when rows repeat that id,
    each is one. A null html is an empty payload, and a page without an id is a
    response only where no other page has its payload.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    keyed = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    originals = keyed.groupBy("digest").agg(F.max("page_id").alias("original"))
    resolved = keyed.join(originals, "digest").select(
        "page_id", "url", "payload", "original", (~F.col("page_id").eqNullSafe(F.col("original"))).alias("revisit")
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, n = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        store, path = open_store(folder)
        store.create_dir(path, recursive=True)
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    out.write(record(*row, date))
                n += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array([name] if n else [], pa.string()), pa.array([n] if n else [], pa.int64())], names=["name", "n"])

    return materialize(map_batches(resolved, write, "name string, n long"), f"{folder}/index")


def records_of(stream) -> Iterator[tuple]:
    """The records of an open WARC file: page_id, type, digest, refers_to, payload (None for a revisit)."""
    with gzip.open(stream) as warc:
        while line := warc.readline():
            if line != b"WARC/1.1\r\n":
                raise ValueError(f"no WARC record begins with {line[:40]!r}")
            headers = {}
            while (line := warc.readline()) != b"\r\n":
                name, _, value = line.decode().rstrip("\r\n").partition(": ")
                headers[name] = value
            block = warc.read(int(headers["Content-Length"]))
            warc.read(4)
            revisit = headers["WARC-Type"] == "revisit"
            digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
            payload = None if revisit else block[block.index(b"\r\n\r\n") + 4 :]
            if payload is not None and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError(f"the payload of {headers['WARC-Record-ID']} doesn't match its digest")
            yield page_of(headers["WARC-Record-ID"]), headers["WARC-Type"], digest, page_of(headers["WARC-Refers-To"]) if revisit else None, payload


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records written under ``folder``, with the columns of RECORDS."""
    index = spark.read.parquet(f"{folder}/index")
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    names = ["page_id", "record_type", "payload_digest", "refers_to", "payload"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
        for name in (n for b in batches for n in b.column("name").to_pylist()):
            rows, held = [], 0
            with store.open_input_file(f"{path}/{name}") as stream:
                for row in records_of(stream):
                    rows.append(row)
                    held += 200 + len(row[-1] or b"")
                    if held > READ_BYTES:
                        yield batch(rows)
                        rows, held = [], 0
            if rows:
                yield batch(rows)

    # One file per task.
    return map_batches(index.select("name").repartition(max(1, index.count())), read, RECORDS)


def resolve_revisits(headers: DataFrame) -> DataFrame:
    """``headers`` (records with payload_bytes, null for revisits) with the size that revisits take from their response."""
    # Responses of equal payloads agree, so one row stands for a digest.
    sizes = headers.filter("record_type = 'response'").groupBy("payload_digest").agg(F.max("payload_bytes").alias("size"))
    revisits = headers.filter("record_type = 'revisit'").join(sizes, "payload_digest").withColumn("payload_bytes", F.col("size"))
    return headers.filter("record_type = 'response'").unionByName(revisits.drop("size"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as deduplicated archives and read them back, a row per page."""
    folder = run_dir(spark, "web-archives")
    write_archives(table(spark, root, "pages"), folder)
    headers = materialize(
        read_archives(spark, folder).withColumn("payload_bytes", F.length("payload").cast("long")).drop("payload"), f"{folder}/headers"
    )
    return resolve_revisits(headers).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
