"""Small capture tables built in the tests, in the shape the jobs read.

Hosts, UUIDs, paths and records here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

CAPTURE_FILES = StructType(
    [
        StructField("file_id", LongType()),
        StructField("capture", StringType()),
        StructField("dialect", StringType()),
        StructField("host_uuid", StringType()),
        StructField("file_name", StringType()),
        StructField("arrived_at", TimestampType()),
    ]
)
LINES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)
TABLE_OF = {
    "trace": "cdm_lines", "cadets": "cdm_lines", "theia": "cdm_lines", "fivedirections": "cdm_lines",
    "sysdig": "sysdig_lines", "etw": "etw_lines",
}
HOST = "11111111-2222-3333-8444-555555555555"


def part_name(capture: str, idx: int) -> str:
    return f"{capture}.json" if idx == 0 else f"{capture}.json.{idx}"


def write_captures(spark: SparkSession, root: str, captures: list[tuple[str, str, list[list[str]]]],
                   extra_deliveries: int = 0) -> None:
    """Write ``capture_files`` and the three line tables under ``root``.

    ``captures`` holds ``(capture, dialect, files)`` with each file a list of
    raw lines. Files are delivered in reverse suffix order, and the first
    ``extra_deliveries`` files are delivered twice, as deliveries can be.
    """
    files, lines = [], {"cdm_lines": [], "sysdig_lines": [], "etw_lines": []}
    file_id, line_id = 1, 1000
    t0 = dt.datetime(2018, 4, 7)
    for capture, dialect, parts in captures:
        for idx, part in reversed(list(enumerate(parts))):
            name = part_name(capture, idx)
            row = (file_id, capture, dialect, HOST, name, t0 + dt.timedelta(hours=file_id))
            files.append(row)
            if file_id <= extra_deliveries:
                files.append(row)
            file_id += 1
            for n, text in enumerate(part, start=1):
                lines[TABLE_OF[dialect]].append((line_id, name, n, text))
                line_id += 1
    spark.createDataFrame(files, CAPTURE_FILES).write.mode("overwrite").parquet(f"{root}/capture_files.parquet")
    for table, rows in lines.items():
        spark.createDataFrame(rows, LINES).write.mode("overwrite").parquet(f"{root}/{table}.parquet")


# --- CDM records ---------------------------------------------------------------------------------

NS = "com.bbn.tc.schema.avro.cdm18"


def u(tag: str) -> str:
    """The test UUID with the given last hex digits, such as ``a1``."""
    return str(uuid.UUID(int=int(tag, 16)))


def ref(tag: str) -> dict:
    return {f"{NS}.UUID": u(tag)}


def cdm(variant: str, body: dict) -> str:
    return json.dumps({"datum": {f"{NS}.{variant}": body}, "CDMVersion": "18"})


def subject(tag: str, parent: str | None, path: str | None) -> str:
    body = {"uuid": u(tag), "properties": {"map": {} if path is None else {"path": path}}}
    if parent is not None:
        body["parentSubject"] = ref(parent)
    return cdm("Subject", body)


def file_object(tag: str, filename: str | None) -> str:
    props = {} if filename is None else {"filename": filename}
    return cdm("FileObject", {"uuid": u(tag), "baseObject": {"properties": {"map": props}}})


def netflow(tag: str, local: str, lport: int, remote: str, rport: int) -> str:
    return cdm("NetFlowObject", {"uuid": u(tag), "localAddress": local, "localPort": lport,
                                 "remoteAddress": remote, "remotePort": rport})


def event(kind: str, subj: str, obj: str | None, ts: int | None, exec_name: str | None = None,
          path: str | None = None) -> str:
    body: dict = {"type": kind, "hostId": HOST, "subject": ref(subj), "properties": {"map": {}}}
    if obj is not None:
        body["predicateObject"] = ref(obj)
    if ts is not None:
        body["timestampNanos"] = ts
    if exec_name is not None:
        body["properties"]["map"]["exec"] = exec_name
    if path is not None:
        body["predicateObjectPath"] = {"string": path}
    return cdm("Event", body)


def read_captures_lines(spark: SparkSession, root: str) -> list:
    """All rows of the three line tables."""
    tables = [spark.read.parquet(f"{root}/{t}.parquet") for t in ("cdm_lines", "sysdig_lines", "etw_lines")]
    return [r for t in tables for r in t.collect()]
