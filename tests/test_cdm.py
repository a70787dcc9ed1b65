"""One CDM capture through the four dialects' rules, edge by edge."""

import pytest
from pyspark.sql import functions as F

from builders import event, file_object, netflow, subject, write_captures
from provenant.operators.summaries import split_by_time
from provenant.plans import cdm

T = 1523633125720000000
# A capture made up for the test; the last line is deliberately truncated.
LINES = [
    subject("a1", "a0", "/sbin/init"),
    subject("a2", "a1", "/bin/sh"),
    file_object("f1", "/bin/cat"),
    file_object("f2", None),
    event("EVENT_SENDTO", "a2", "e1", T - 50, "sh"),
    netflow("e1", "localhost", 5000, "10.0.0.9", 80),
    event("EVENT_EXECUTE", "a2", "f1", T - 40, "sh", "/bin/cat"),
    event("EVENT_READ", "a2", "f2", T - 30, "cat", "/etc/passwd"),
    netflow("e1", "10.0.0.1", 5001, "fe80::1", 80),
    event("EVENT_RECVFROM", "a2", "e1", T, "cat"),
    event("EVENT_FORK", "a2", "a3", T + 10, "cat"),
    event("EVENT_WRITE", "a2", "f3", T + 20, "cat", "/tmp/out"),
    event("EVENT_EXECUTE", "a3", "f3", T + 30, "cat", "/tmp/out"),
    event("EVENT_OPEN", "a2", "f1", T + 40, "cat"),
    '{"datum":',
]
NET = "NET"

# (seq, sub) -> (content, actor name, target name or path, ts), per dialect.
EXPECTED = {
    "trace": {
        (7, 0): ("PROCESS_FORK", "unknown", "/bin/cat", 0),
        (7, 1): ("PROCESS_LOAD", "/bin/cat", "/bin/cat", T - 40),
        (8, 0): ("FILE_READ", "cat", "/etc/passwd", T - 30),
        (10, 0): ("NET_CONNECT", "cat", NET, T),
        (11, 0): ("PROCESS_FORK", "cat", "cat", 0),
        (12, 0): ("FILE_WRITE", "cat", "/tmp/out", T + 20),
        (13, 0): ("PROCESS_FORK", "cat", "/tmp/out", 0),
        (13, 1): ("PROCESS_LOAD", "/tmp/out", "/tmp/out", T + 30),
    },
    "cadets": {
        (7, 0): ("PROCESS_FORK", "unknown", "/bin/cat", T - 41),
        (7, 1): ("PROCESS_LOAD", "/bin/cat", "/bin/cat", T - 40),
        (8, 0): ("FILE_READ", "cat", "/etc/passwd", T - 30),
        (10, 0): ("NET_CONNECT", "cat", NET, T),
        (11, 0): ("PROCESS_FORK", "cat", "cat", 0),
        (12, 0): ("FILE_WRITE", "cat", "/tmp/out", T + 20),
        (13, 0): ("PROCESS_FORK", "cat", "/tmp/out", T + 29),
        (13, 1): ("PROCESS_LOAD", "/tmp/out", "/tmp/out", T + 30),
    },
    "theia": {
        (7, 0): ("PROCESS_FORK", "/bin/sh", "/bin/cat", T - 40),
        (7, 1): ("PROCESS_LOAD", "/bin/cat", "/bin/cat", T - 40),
        (8, 0): ("FILE_READ", "/bin/cat", "null", T - 30),
        (10, 0): ("NET_CONNECT", "/bin/cat", NET, T),
    },
    "fivedirections": {
        (7, 0): ("PROCESS_FORK", "unknown", "/bin/cat", T - 40),
        (7, 1): ("PROCESS_LOAD", "/bin/cat", "/bin/cat", T - 40),
        (8, 0): ("FILE_READ", "/bin/cat", "/etc/passwd", T - 30),
        (10, 0): ("NET_CONNECT", "/bin/cat", NET, T),
        (12, 0): ("FILE_WRITE", "/bin/cat", "/tmp/out", T + 20),
        (13, 0): ("PROCESS_FORK", "/bin/cat", "/tmp/out", T + 30),
        (13, 1): ("PROCESS_LOAD", "/tmp/out", "/tmp/out", T + 30),
    },
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("cdm"))
    write_captures(spark, path, [(f"{d}-x", d, [LINES]) for d in EXPECTED])
    return path


@pytest.fixture(scope="module")
def resolved(spark, root):
    judged, edges = cdm._resolve(spark, root, tuple(EXPECTED))
    return judged.collect(), edges.collect()


def _target(e):
    if e["content"] == "NET_CONNECT":
        return NET
    if e["content"] == "PROCESS_FORK":
        return e["child_name"]
    return e["file_path"]


@pytest.mark.parametrize("dialect", list(EXPECTED))
def test_edges_per_dialect(resolved, dialect):
    _, edges = resolved
    got = {
        (e["seq"], e["sub"]): (e["content"], e["proc_name"], _target(e), e["ts"])
        for e in edges if e["dialect"] == dialect
    }
    assert got == EXPECTED[dialect]


@pytest.mark.parametrize("dialect", list(EXPECTED))
def test_network_edge_uses_the_first_declaration(resolved, dialect):
    _, edges = resolved
    (net,) = [e for e in edges if e["dialect"] == dialect and e["content"] == "NET_CONNECT"]
    assert tuple(net["sip"]) == (127, 0, 0, 1) and net["sport"] == 5000
    assert tuple(net["dip"]) == (10, 0, 0, 9) and net["dport"] == 80
    assert net["direction"] == "IN"


def test_truncated_line_is_an_error_everywhere(resolved):
    judged, _ = resolved
    last = {r["dialect"]: r["outcome"] for r in judged if r["seq"] == 15}
    assert last == {d: "error" for d in EXPECTED}


def test_theia_drops_events_on_undeclared_files(resolved):
    judged, _ = resolved
    theia = {r["seq"]: (r["outcome"], r["reason"]) for r in judged if r["dialect"] == "theia"}
    assert theia[12][0] == "drop" and theia[13][0] == "drop"
    assert theia[5] == ("drop", "socket not declared in this part")


def test_trace_split_at_cutoff(spark, root):
    edges = cdm.cdm_edges(spark, root, ("trace",))
    test = split_by_time(edges, T).filter(F.col("split") == "test").select("seq", "sub").collect()
    assert sorted((r["seq"], r["sub"]) for r in test) == [(10, 0), (12, 0), (13, 1)]


def test_ids_follow_the_entity_uuids(resolved):
    _, edges = resolved
    (load,) = [e for e in edges if e["dialect"] == "trace" and (e["seq"], e["sub"]) == (7, 1)]
    # a2 and f1 keys from their UUID text.
    assert (load["proc_pid"], load["proc_ts"]) == (1970134696, 2197977722842856105)
    assert load["file_id"] == -1208034945405665598
    assert load["host_id"] == -8915907537294502571


def test_event_kinds_are_read_from_stored_records(spark, root):
    assert all("/records/" in f for f in cdm.classify_cdm_events(spark, root).inputFiles())


def test_lines_of_one_table_file_are_decoded_by_many_tasks(spark, root, tmp_path):
    for table in ("capture_files", "cdm_lines"):
        spark.read.parquet(f"{root}/{table}.parquet").coalesce(1).write.parquet(str(tmp_path / f"{table}.parquet"))
    merged = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merged)
    spark.conf.set(merged, "false")
    try:
        assert len(cdm.records(spark, str(tmp_path)).inputFiles()) > 2
    finally:
        spark.conf.set(merged, before)
