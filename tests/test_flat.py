"""The sysdig and Windows dialects on small hand-written captures."""

import json

import pytest
from pyspark.sql import functions as F

from builders import write_captures
from provenant.operators import sysdig
from provenant.plans import analysis, flat
from provenant.runtime import materialize

# All log records below are made up for the tests.
SYSDIG = [
    {"evt.type": "execve", "evt.time": 100, "proc.name": "cat", "proc.cmdline": "cat x", "proc.pname": "bash",
     "proc.pcmdline": "bash"},
    {"evt.type": "readv", "evt.time": 101, "proc.name": "bash", "proc.cmdline": "bash", "fd.name": "/etc/passwd"},
    {"evt.type": "sendto", "evt.time": 102, "proc.name": "bash", "proc.cmdline": "bash",
     "fd.name": "10.0.0.1:5000->203.100.113.200:443"},
    {"evt.type": "clone", "evt.time": 103, "proc.name": "bash", "proc.cmdline": "bash"},
    {"evt.type": "recvfrom", "evt.time": 104, "proc.name": "bash", "proc.cmdline": "bash", "fd.name": "/run/x.sock"},
    {"evt.type": "sendto", "evt.time": 105, "proc.name": "bash", "proc.cmdline": "bash", "fd.name": "::1:5000->::1:80"},
]
# Deliberately broken lines, made up for the test: blank, truncated, unmapped, repeated, non-object, no type.
ODD_SYSDIG = [
    "",
    '{"evt.type": "read", "evt.time": 1',
    '{"evt.type": "openat", "evt.time": 7}',
    json.dumps(SYSDIG[1]),
    json.dumps(SYSDIG[1]),
    '[1, 2]',
    '{"evt.time": 9}',
]
ETW = [
    {"EventName": "Thread/Start", "PID": 40},
    {"EventName": "Process/Start", "PID": 40, "PName": "cmd", "ParentID": "4", "PPName": "explorer",
     "CommandLine": "cmd /c dir"},
    {"EventName": "Image/Load", "PID": 40, "PName": "cmd", "FileName": "C:\\Windows\\a.dll"},
    {"EventName": "TcpIp/Recv", "PID": 40, "PName": "cmd", "saddr": "localhost", "daddr": "10.0.0.9",
     "sport": "49,152", "dport": "80"},
    {"EventName": "Process/Stop", "PID": 40, "ImageFileName": "cmd.exe", "ParentID": "1,234",
     "CommandLine": "cmd /c dir"},
    {"EventName": "FileIO/Write", "PID": 40, "FileName": "C:\\x"},
]
BASH = (-1254470663, -5108655058172719511)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("flat"))
    write_captures(spark, path, [
        ("sysdig-a", "sysdig", [[json.dumps(r) for r in SYSDIG], ODD_SYSDIG]),
        ("etw-a", "etw", [[json.dumps(r) for r in ETW]]),
    ], extra_deliveries=1)
    return path


def _by_seq(df):
    return {r["seq"]: r for r in df.collect()}


def test_sysdig_edges(spark, root):
    edges = _by_seq(flat.normalize_sysdig_edges(spark, root))
    assert set(edges) == {1, 2, 3, 10, 11}
    e = edges[1]
    assert (e["content"], e["proc_pid"], e["proc_ts"], e["proc_name"], e["child_name"]) == (
        "PROCESS_EXEC", *BASH, "bash", "cat")
    assert e["host_id"] == -5536012476634842922 and e["ts"] == 100
    assert (edges[2]["content"], edges[2]["file_id"], edges[2]["file_path"]) == (
        "FILE_READ", -7810604898510657903, "/etc/passwd")
    n = edges[3]
    assert n["content"] == "NET_CONNECT" and n["direction"] == "OUT"
    assert tuple(n["sip"]) == (10001, 0, 0, 0) and n["sport"] == 5000
    assert tuple(n["dip"]) == (100113200, 0, 0, 0) and n["dport"] == 443


def test_sysdig_rejects(spark, root):
    rejects = _by_seq(flat.sysdig_rejects(spark, root))
    assert {s: r["severity"] for s, r in rejects.items()} == {
        4: "drop", 5: "drop", 6: "error", 7: "drop", 8: "drop", 12: "drop", 13: "error"}


def test_sysdig_split_counts_sum_to_edges(spark, root):
    counts = flat.edge_counts_by_split_and_kind(spark, root, cutoff=102).collect()
    assert sorted((r["split"], r["content"], r["n"]) for r in counts) == [
        ("test", "NET_CONNECT", 1), ("train", "FILE_READ", 3), ("train", "PROCESS_EXEC", 1)]


def test_etw_edges(spark, root):
    edges = _by_seq(flat.normalize_etw_edges(spark, root))
    assert set(edges) == {2, 3, 4, 5}
    assert all(e["ts"] == s for s, e in edges.items())
    start = edges[2]
    assert (start["content"], start["proc_pid"], start["proc_name"]) == ("PROCESS_EXEC", 4, "explorer")
    assert (start["child_pid"], start["child_ts"], start["child_name"]) == (40, -7329213936779287470, "cmd")
    assert (edges[3]["content"], edges[3]["file_path"]) == ("FILE_READ", "C:\\Windows\\a.dll")
    net = edges[4]
    assert net["direction"] == "IN" and tuple(net["sip"]) == (127, 0, 0, 1) and net["sport"] == 49152
    assert tuple(net["dip"]) == (10, 0, 0, 9) and net["dport"] == 80
    stop = edges[5]
    assert (stop["proc_pid"], stop["proc_name"], stop["child_pid"], stop["child_name"]) == (40, "cmd", 1, "cmd")


def test_etw_rejects(spark, root):
    rejects = _by_seq(flat.etw_rejects(spark, root))
    assert {s: r["severity"] for s, r in rejects.items()} == {6: "drop"}


def test_flat_packs_cover_every_edge_once(spark, root):
    packs = flat.pack_flat_edges(spark, root)
    ids = [i for r in packs.collect() for i in r["edge_ids"]]
    edges = flat.flat_edges(spark, root).select("line_id").collect()
    assert sorted(ids) == sorted(r[0] for r in edges)
    assert packs.filter(F.col("n_logs") != F.size("edge_ids")).count() == 0


@pytest.mark.parametrize("job", [
    flat.flat_edges, flat.edge_counts_by_split_and_kind, flat.sysdig_time_window_counts, flat.flat_edge_counts_by_host,
    flat.flat_process_vertices, flat.flat_file_vertices, flat.flat_socket_pairs, flat.sysdig_process_edges, flat.sysdig_file_edges,
])
def test_edges_are_read_from_stored_judgements(spark, root, job):
    files = job(spark, root).inputFiles()
    assert files and all("/judged/" in f for f in files)


@pytest.mark.parametrize("job, table", [(flat.sysdig_rejects, "rejects"), (flat.etw_rejects, "rejects"), (flat.split_flat_edges_by_time, "edges")])
def test_tables_are_written_from_stored_judgements(spark, root, monkeypatch, job, table):
    read, write = {}, flat.materialize

    def noted(df, path, **options):
        read[path.rsplit("/", 1)[1]] = df.inputFiles()
        return write(df, path, **options)

    monkeypatch.setattr(flat, "materialize", noted)
    job(spark, root)
    assert read[table] and all("/judged/" in f for f in read[table])


def test_runs_of_processes_are_read_from_stored_records(spark, root):
    assert not any("_lines.parquet" in f and "etw" in f for f in analysis.etw_process_runs(spark, root).inputFiles())


def test_lines_of_one_table_file_are_judged_by_many_tasks(spark, root, tmp_path):
    for table in ("capture_files", "sysdig_lines"):
        spark.read.parquet(f"{root}/{table}.parquet").coalesce(1).write.parquet(str(tmp_path / f"{table}.parquet"))
    merged = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merged)
    spark.conf.set(merged, "false")
    try:
        assert len(flat.stored_judged(spark, str(tmp_path), ("sysdig",)).inputFiles()) > 2
    finally:
        spark.conf.set(merged, before)


def test_sysdig_rules_evaluate_each_step_once(spark):
    lines = spark.range(1).selectExpr(
        "id AS line_id", "'c' AS capture", "'sysdig' AS dialect", "0 AS file_idx", "id AS seq", "string(id) AS line")
    plan = sysdig.normalize(lines)._jdf.queryExecution().optimizedPlan().toString()
    # One digest each for the actor, the child and the file; four searches in the address pair, and the rules' own.
    assert plan.count("md5(") == 3
    assert plan.count("instr(") <= 8


@pytest.mark.parametrize("job, columns", [
    (flat.flat_process_vertices, "host_id content proc_pid proc_ts proc_name child_pid child_ts child_name"),
    (flat.sysdig_time_window_counts, "content ts"),
    (flat.flat_file_vertices, "host_id content proc_pid proc_ts file_id file_path"),
    (flat.etw_rejects, "line_id capture dialect file_idx seq reason line"),
    (flat.sysdig_file_edges, "event_type line_id capture seq host_id content ts proc_pid proc_ts proc_name proc_cmdline file_id file_path"),
    (flat.sysdig_process_edges, "event_type line_id capture seq host_id content ts proc_pid proc_ts proc_name proc_cmdline child_pid child_ts child_name child_cmdline"),
    (analysis.edge_totals_by_host_kind_hour, "dialect host_id content ts proc_pid proc_ts"),
    (analysis.process_activity_bursts, "dialect capture ts proc_pid proc_ts file_id dip"),
    (analysis.process_peer_counts, "capture content ts proc_pid proc_ts dip"),
])
def test_only_columns_in_use_are_stored(spark, root, monkeypatch, job, columns):
    stored = []
    monkeypatch.setattr(flat, "materialize", lambda df, path: stored.append(df.columns) or materialize(df, path))
    job(spark, root)
    assert sorted(stored[0]) == sorted(["outcome", *columns.split()])
