"""Lines that a log seldom holds: wrong types, text behind the object, missing hosts. All of them are made up."""

import json

import pytest
from pyspark.sql import functions as F

from builders import NS, cdm as record, event, file_object, netflow, ref, subject, u, write_captures
from provenant.plans import cdm, flat
from provenant.sources.lines import read_table
from provenant.streaming import captures as capture_stream


def changed(line: str, **fields) -> str:
    """An Event line with other values, or without those that are None."""
    data = json.loads(line)
    body = data["datum"][f"{NS}.Event"]
    body |= fields
    data["datum"][f"{NS}.Event"] = {k: v for k, v in body.items() if v is not None}
    return json.dumps(data)


EXEC = event("EVENT_EXECUTE", "a1", "f1", 5, path="/bin/ls")
READ = event("EVENT_READ", "a1", "f1", 9, path="/etc/hosts")
FIVE = [
    READ,
    changed(EXEC, timestampNanos=None),
    READ,
    changed(event("EVENT_EXECUTE", "a1", None, 5, path="/bin/cat"), hostId="no host"),
    changed(READ, hostId="no host"),
    changed(READ, hostId=None),
]
THEIA = [
    record("Subject", {"uuid": u("a2"), "parentSubject": ref("a1")}),
    file_object("f1", "/bin/sh"),
    changed(event("EVENT_EXECUTE", "a2", "f1", 7)),
    event("EVENT_READ", "a2", "f9", 8),
]
TRACE = [
    subject("a1", None, None),
    changed(event("EVENT_FORK", "a1", "a2", 3, exec_name="sh"), hostId="x"),
    READ + " trailing",
    READ + "," + READ,
    READ + "]",
    "[" + READ + "]",
    changed(READ, type=7),
    changed(READ, predicateObjectPath={"string": 12}),
    changed(READ, predicateObjectPath={"string": "12"}),
    netflow("c1", "10.0.0.1", 1, "10.0.0.2", 2),
    event("EVENT_SENDTO", "a1", "c1", 11, exec_name="sh"),
    event("EVENT_SENDTO", "a1", "c2", 12, exec_name="sh"),
]
SYSDIG = [
    {"evt.type": "read", "evt.time": 5, "proc.name": 7, "proc.cmdline": "x", "fd.name": "/a"},
    {"evt.type": "read", "evt.time": 5, "proc.name": "7", "proc.cmdline": {"a": 1}, "fd.name": "true"},
    {"evt.type": True, "evt.time": "5"},
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd"))
    write_captures(spark, path, [
        ("five", "fivedirections", [FIVE]), ("theia", "theia", [THEIA]), ("trace", "trace", [TRACE]),
        ("sysdig", "sysdig", [[*map(json.dumps, SYSDIG), json.dumps(SYSDIG[1]) + " more"]]),
        ("etw", "etw", [['{"EventName": "FileIO/Read", "PID": "1"} more', '{"EventName": "x"}']]),
    ])
    return path


def by_seq(df, *columns):
    return {r["seq"]: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in df.collect()}


def test_an_execute_with_a_path_names_its_process_whatever_it_lacks(spark, root):
    names = by_seq(cdm.fivedirections_actor_names(spark, root), "actor_name")
    assert names == {1: "unknown", 3: "/bin/ls", 5: "/bin/cat", 6: "/bin/cat"}
    edges = by_seq(cdm.fivedirections_file_edges(spark, root), "proc_name", "host_id")
    host = edges[1][1]
    assert host is not None
    assert edges == {1: ("unknown", host), 3: ("/bin/ls", host), 5: ("/bin/cat", None), 6: ("/bin/cat", None)}


def test_a_subject_without_properties_still_has_its_parent(spark, root):
    history = cdm.cdm_parent_history(spark, root).filter(F.col("capture") == "theia")
    assert by_seq(history, "child_uuid", "parent_uuid", "source") == {1: (u("a2"), u("a1"), "subject")}
    edges = cdm.cdm_exec_edges(spark, root).filter(F.col("capture") == "theia").collect()
    assert sorted((e["sub"], e["content"], e["proc_name"]) for e in edges) == [(0, "PROCESS_FORK", "unknown"), (1, "PROCESS_LOAD", "/bin/sh")]


def test_a_malformed_host_gives_edges_without_one(spark, root):
    assert by_seq(cdm.cdm_fork_edges(spark, root), "host_id", "child_name") == {2: (None, "sh")}


def test_fields_of_other_types_are_null(spark, root):
    records = by_seq(flat.sysdig_records(spark, root), "evt_type", "evt_time", "proc_name", "proc_cmdline", "fd_name")
    assert records == {1: ("read", 5, None, "x", "/a"), 2: ("read", 5, "7", None, "true"), 3: (None, None, None, None, None)}


def test_trace_edges_need_no_other_lookups(spark, root):
    edges = cdm.cdm_edges(spark, root, ("trace",))
    columns = ["seq", "ts", "proc_name", "file_path", "sport"]
    rows = lambda df, kind: sorted(tuple(r[c] for c in columns if c in df.columns) for r in df.collect() if r["content"].startswith(kind))
    files, nets = cdm.trace_cadets_file_edges(spark, root), cdm.trace_cadets_net_edges(spark, root)
    assert rows(files, "FILE") == rows(edges.select(*files.columns), "FILE") != []
    assert rows(nets, "NET") == rows(edges.select(*nets.columns), "NET") != []


def test_a_closed_capture_does_not_wait_for_a_lost_part(spark, tmp_path):
    root, source, out = (str(tmp_path / x) for x in ("tables", "source", "out"))
    write_captures(spark, root, [("trace", "trace", [TRACE, TRACE, TRACE])])
    files = read_table(spark, root, "capture_files").filter(~F.col("file_name").endswith(".json.1"))
    files.write.mode("append").parquet(source)
    capture_stream.start(spark, source, root, out, files_per_batch=10).awaitTermination()
    done = lambda: sorted(r["file_idx"] for r in spark.read.parquet(f"{out}/state").collect())
    assert done() == [0]
    end = spark.createDataFrame([("trace", 3)], "capture string, n_files bigint")
    end.write.mode("append").parquet(source)
    capture_stream.start(spark, source, root, out).awaitTermination()
    assert done() == [0, 2]
    last = spark.read.parquet(f"{out}/state").filter("file_idx = 2").first()
    assert (last["first_seq"], last["last_seq"]) == (len(TRACE) + 1, 2 * len(TRACE))
