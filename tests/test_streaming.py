"""Streaming jobs give the batch result, whatever the batches and across restarts."""

import json

import pytest
from pyspark.sql import functions as F

from builders import write_captures
from test_cdm import LINES as CDM_LINES
from test_flat import ETW, SYSDIG, ODD_SYSDIG
from provenant.plans import cdm, flat
from provenant.sources.lines import LINE_COLUMNS, dialect_lines, read_table
from provenant.streaming import captures as capture_stream
from provenant.streaming import flat as flat_stream


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("stream"))
    write_captures(spark, path, [
        ("trace-s", "trace", [CDM_LINES[:6], CDM_LINES[6:11], CDM_LINES[11:]]),
        ("theia-s", "theia", [CDM_LINES, CDM_LINES]),
        ("sysdig-s", "sysdig", [[json.dumps(r) for r in SYSDIG] + ODD_SYSDIG]),
        ("etw-s", "etw", [[json.dumps(r) for r in ETW] * 3]),
    ])
    return path


def test_flat_stream_equals_batch(spark, root):
    streamed = flat_stream.flat_normalize_stream(spark, root, waves=3, files_per_wave=2).collect()
    batch = flat.flat_edges(spark, root).collect()
    cols = ["line_id", "capture", "seq", "content", "ts", "proc_pid", "proc_ts"]
    assert sorted(tuple(r[c] for c in cols) for r in streamed) == sorted(tuple(r[c] for c in cols) for r in batch)


def test_capture_stream_holds_early_files_and_equals_batch(spark, root, tmp_path):
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    catalogue = read_table(spark, root, "capture_files").filter(F.col("dialect").isin("trace", "theia"))
    # Deliveries of the last trace part arrive first; it must wait for the others.
    first = catalogue.filter(F.col("file_name").endswith(".json.2"))
    rest = catalogue.filter(~F.col("file_name").endswith(".json.2"))
    first.write.mode("append").parquet(source)
    capture_stream.start(spark, source, root, out).awaitTermination()
    held = spark.read.parquet(f"{out}/held")
    # Each batch records the whole set still waiting; the newest batch has the current one.
    newest = held.agg(F.max("batch_id")).first()[0]
    assert [r["file_name"] for r in held.filter(F.col("batch_id") == newest).collect()] == ["trace-s.json.2"]
    rest.repartition(3).write.mode("append").parquet(source)
    capture_stream.start(spark, source, root, out).awaitTermination()

    streamed = spark.read.parquet(f"{out}/edges").drop("batch_id").collect()
    batch = cdm.cdm_edges(spark, root, ("trace", "theia")).collect()
    cols = ["line_id", "sub", "seq", "content", "ts", "proc_name", "child_name", "file_path"]
    assert sorted(tuple(r[c] for c in cols) for r in streamed) == sorted(tuple(r[c] for c in cols) for r in batch)

    state = spark.read.parquet(f"{out}/state").collect()
    trace = sorted((r["file_idx"], r["first_seq"], r["last_seq"], r["json_count"], r["pack_count"])
                   for r in state if r["capture"] == "trace-s")
    assert trace == [(0, 1, 6, 6, 1), (1, 7, 11, 11, 1), (2, 12, 15, 15, 1)]
    logs = {r["capture"]: max(x["log_count"] for x in state if x["capture"] == r["capture"]) for r in state}
    per_capture = {}
    for r in batch:
        per_capture[r["capture"]] = per_capture.get(r["capture"], 0) + 1
    assert logs == per_capture


def test_lines_of_one_file_are_judged_by_many_tasks(spark, root, tmp_path):
    lines = dialect_lines(spark, root, flat.FLAT).select(*LINE_COLUMNS).coalesce(1)
    flat_stream.normalize_batch(lines, 0, str(tmp_path))
    # A task for each of the two dialects would write two files.
    assert len(list(tmp_path.glob("judged/batch_id=0/part-*"))) > 2
