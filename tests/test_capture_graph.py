"""Whole-capture state, training sets and backward tracing. All records are made up for the tests."""

import random

from builders import event, netflow, subject, write_captures
from provenant.plans import cdm

CUTOFF = 5_000


def test_entities_stay_known_in_later_parts(spark, tmp_path):
    root = str(tmp_path)
    first = [netflow("e1", "10.0.0.1", 80, "10.0.0.2", 81), subject("a2", "a1", None)]
    second = [
        event("EVENT_SENDTO", "a2", "e1", CUTOFF - 1, "sh"),
        event("EVENT_EXECUTE", "a2", "f1", CUTOFF, None, "/bin/x"),
        event("EVENT_FORK", "a2", "a3", None, "sh"),
        event("EVENT_FORK", "a2", "a4", CUTOFF + 1, "sh"),
    ]
    # The other capture uses the same socket but never declares it.
    write_captures(spark, root, [("one", "trace", [first, second]), ("two", "trace", [second[:1]])])
    plain = cdm.normalize_cdm_edges(spark, root)
    assert sorted((r.seq, r.sub, r.content) for r in plain.collect()) == [
        (4, 0, "PROCESS_LOAD"), (5, 0, "PROCESS_FORK"), (6, 0, "PROCESS_FORK")
    ]
    sets = cdm.cdm_train_test_sets(spark, root, CUTOFF)
    assert sets.columns == [*plain.columns, "split"]
    assert sorted((r.capture, r.seq, r.sub, r.content, r.split) for r in sets.collect()) == [
        ("one", 3, 0, "NET_CONNECT", "train"),
        ("one", 4, 0, "PROCESS_FORK", "test"),
        ("one", 4, 1, "PROCESS_LOAD", "test"),
        ("one", 5, 0, "PROCESS_FORK", "train"),
        ("one", 6, 0, "PROCESS_FORK", "test"),
    ]


def _ends(e):
    """Source and target of an edge's influence, read off its columns."""
    actor = ("process", e.proc_pid, e.proc_ts)
    if e.content == "PROCESS_FORK":
        return actor, ("process", e.child_pid, e.child_ts)
    if e.content == "NET_CONNECT":
        socket = ("socket", e.sip, e.dip, e.sport, e.dport)
        return (socket, actor) if e.direction == "IN" else (actor, socket)
    file = ("file", e.file_id)
    return (actor, file) if e.content == "FILE_WRITE" else (file, actor)


def _paths_back(edges, vertex, seq, last):
    """Follow every path back from ``vertex`` whose next edge is at ``seq`` or before."""
    for e in edges:
        source, target = _ends(e)
        if target == vertex and e.seq <= seq and e.seq > last.get(source, 0):
            last[source] = e.seq
            _paths_back(edges, source, e.seq, last)


def test_trace_back_finds_every_path(spark, tmp_path):
    root, draw = str(tmp_path), random.Random(8)
    captures = []
    for name in ("one", "two"):
        lines = [netflow(f, "10.0.0.1", i, "10.0.0.2", i) for i, f in enumerate(["e1", "e2"])]
        for _ in range(60):
            kind = draw.choice(["FORK", "READ", "WRITE", "SENDTO", "RECVFROM", "EXECUTE"])
            pool = {"FORK": ["a1", "a2", "a3", "a4", "a5", "a6"], "SENDTO": ["e1", "e2"], "RECVFROM": ["e1", "e2"]}
            other = draw.choice(pool.get(kind, ["f1", "f2", "f3", "f4", "f5"]))
            lines.append(event(f"EVENT_{kind}", draw.choice(pool["FORK"]), other, 7, "sh", "/x"))
        captures.append((name, "cadets", [lines]))
    captures.append(("quiet", "cadets", [[event("EVENT_READ", "a1", "f1", 7, "sh", "/x")]]))
    write_captures(spark, root, captures)
    edges = cdm.normalize_cdm_edges(spark, root).collect()
    want = set()
    for name in ("one", "two"):
        own = [e for e in edges if e.capture == name]
        alert = max((e for e in own if e.content == "PROCESS_LOAD"), key=lambda e: e.seq)
        start = ("process", alert.proc_pid, alert.proc_ts)
        last = {start: alert.seq}
        _paths_back(own, start, alert.seq, last)
        want |= {(name, vertex, seq) for vertex, seq in last.items()}
    found = cdm.trace_back_execution(spark, root).collect()
    fields = {"process": ["pid", "pid_ts"], "file": ["file_id"], "socket": ["sip", "dip", "sport", "dport"]}
    assert len(found) == len(want) > 10
    assert {(r.capture, (r.kind, *(r[c] for c in fields[r.kind])), r.last_seq) for r in found} == want
