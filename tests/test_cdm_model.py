"""The trace, cadets and fivedirections rules as a line-by-line model, compared with the Spark plan.

The model keeps the entity maps a sequential reader would (sockets, parents,
names), reset at each part file, and emits edges as it reads. The captures
are random and made up for the test: every event has a host, subject, time
and property map; exec names, object paths, objects and usable addresses may
be missing. trace reads on with defaults; cadets stops on a missing exec
name (except on executes) or a missing path; fivedirections stops on a missing
object or an execute without a path. A line the reader stops on writes no state.
"""

import random

import pytest

from builders import event, file_object, netflow, subject, u, write_captures
from provenant.plans import cdm

PROCS = ["a0", "a1", "a2", "a3", "a4"]
HOT = "a1"
FILES = ["f1", "f2", "f3"]
FLOWS = ["e1", "e2", "e3"]
ADDRESSES = ["10.0.0.1", "localhost", "192.168.1.7", "NA", "fe80::1", "10.9.8.7"]
EXECS = ["sh", "cat", "ls", None]
PATHS = ["/bin/sh", "/tmp/x", "/etc/passwd", None]
KINDS = ["EVENT_FORK", "EVENT_EXECUTE", "EVENT_READ", "EVENT_WRITE", "EVENT_SENDTO", "EVENT_RECVFROM",
         "EVENT_CONNECT", "EVENT_OPEN"]


def _usable(a):
    return a == "localhost" or ("." in a and "/" not in a and all(p.isdigit() for p in a.split(".")[:4]))


def _ipv4(a):
    a = "127.0.0.1" if a == "localhost" else a
    return tuple(int(p) for p in a.split(".")[:4])


def _random_capture(rnd, n_files, n_lines):
    files, records = [], []
    for _ in range(n_files):
        lines, recs = [], []
        for _ in range(n_lines):
            r = rnd.random()
            if r < 0.15:
                child, parent = rnd.choice(PROCS), rnd.choice(PROCS + [None])
                rec = ("subject", child, parent)
                lines.append(subject(child, parent, "/bin/x"))
            elif r < 0.22:
                f, name = rnd.choice(FILES), rnd.choice(PATHS)
                rec = ("file", f, name)
                lines.append(file_object(f, name))
            elif r < 0.3:
                f, la, ra = rnd.choice(FLOWS), rnd.choice(ADDRESSES), rnd.choice(ADDRESSES)
                lp, rp = rnd.randrange(1, 60000), rnd.randrange(1, 60000)
                rec = ("flow", f, la, lp, ra, rp)
                lines.append(netflow(f, la, lp, ra, rp))
            else:
                kind = rnd.choice(KINDS)
                subj = HOT if rnd.random() < 0.5 else rnd.choice(PROCS)
                if kind == "EVENT_FORK":
                    obj = rnd.choice(PROCS)
                elif kind in ("EVENT_SENDTO", "EVENT_RECVFROM", "EVENT_CONNECT"):
                    obj = rnd.choice(FLOWS)
                else:
                    obj = rnd.choice(FILES)
                if rnd.random() < 0.05:
                    obj = None
                ts = 1_000_000 + rnd.randrange(0, 10_000)
                ex, path = rnd.choice(EXECS), rnd.choice(PATHS)
                rec = ("event", kind, subj, obj, ts, ex, path)
                lines.append(event(kind, subj, obj, ts, ex, path))
            recs.append(rec)
        files.append(lines)
        records.append(recs)
    return files, records


def _five_model(records):
    """fivedirections: names come only from executes, forks only record parents."""
    out, seq = [], 0
    for recs in records:
        flows, parents, names = {}, {}, {}
        for rec in recs:
            seq += 1
            if rec[0] == "subject":
                _, child, parent = rec
                if parent is not None:
                    parents[u(child)] = u(parent)
                continue
            if rec[0] == "file":
                continue
            if rec[0] == "flow":
                _, f, la, lp, ra, rp = rec
                if _usable(la) and _usable(ra):
                    flows[u(f)] = (_ipv4(la), lp, _ipv4(ra), rp)
                continue
            _, kind, subj, obj, ts, ex, path = rec
            if kind == "EVENT_OPEN" or obj is None:
                continue
            s, o = u(subj), u(obj)
            if kind == "EVENT_FORK":
                parents[o] = s
            elif kind == "EVENT_EXECUTE":
                if path is None:
                    continue
                names[s] = path
                parent = parents.get(s)
                if parent is not None:
                    out.append((seq, 0, "PROCESS_FORK", names.get(parent, "unknown"), path, ts))
                    out.append((seq, 1, "PROCESS_LOAD", path, path, ts))
                else:
                    out.append((seq, 0, "PROCESS_LOAD", path, path, ts))
            elif kind in ("EVENT_READ", "EVENT_WRITE"):
                if path is None:
                    continue
                content = "FILE_READ" if kind == "EVENT_READ" else "FILE_WRITE"
                out.append((seq, 0, content, names.get(s, "unknown"), path, ts))
            else:
                flow = flows.get(o)
                if flow is not None:
                    out.append((seq, 0, "NET_CONNECT", names.get(s, "unknown"), flow, ts))
    return out


def _theia_model(records):
    """theia: names and paths come from the subject and file maps; forks are not read."""
    out, seq = [], 0
    for recs in records:
        flows, parents, names, files = {}, {}, {}, {}
        for rec in recs:
            seq += 1
            if rec[0] == "subject":
                _, child, parent = rec
                if parent is None:
                    continue
                parents[u(child)] = u(parent)
                names[u(child)] = "/bin/x"
                names[u(parent)] = "/bin/x"
                continue
            if rec[0] == "file":
                _, f, name = rec
                files[u(f)] = name if name is not None else "null"
                continue
            if rec[0] == "flow":
                _, f, la, lp, ra, rp = rec
                if _usable(la) and _usable(ra):
                    flows[u(f)] = (_ipv4(la), lp, _ipv4(ra), rp)
                continue
            _, kind, subj, obj, ts, ex, path = rec
            if kind in ("EVENT_OPEN", "EVENT_FORK") or obj is None:
                continue
            s, o = u(subj), u(obj)
            if kind == "EVENT_EXECUTE":
                exe = files.get(o)
                if exe is None:
                    continue
                parent = parents.get(s)
                if parent is not None:
                    out.append((seq, 0, "PROCESS_FORK", names.get(parent, "unknown"), exe, ts))
                    out.append((seq, 1, "PROCESS_LOAD", exe, exe, ts))
                else:
                    out.append((seq, 0, "PROCESS_LOAD", exe, exe, ts))
                names[s] = exe
            elif kind in ("EVENT_READ", "EVENT_WRITE"):
                target = files.get(o)
                if target is None:
                    continue
                content = "FILE_READ" if kind == "EVENT_READ" else "FILE_WRITE"
                out.append((seq, 0, content, names.get(s, "unknown"), target, ts))
            else:
                flow = flows.get(o)
                if flow is not None:
                    out.append((seq, 0, "NET_CONNECT", names.get(s, "unknown"), flow, ts))
    return out


def _model(records, dialect="trace"):
    """Edges as ``(seq, sub, content, actor name, target, ts)``, reading line by line."""
    if dialect == "fivedirections":
        return _five_model(records)
    if dialect == "theia":
        return _theia_model(records)
    strict = dialect == "cadets"
    out, seq = [], 0
    for recs in records:
        flows, parents, names = {}, {}, {}
        for rec in recs:
            seq += 1
            if rec[0] == "subject":
                _, child, parent = rec
                if parent is not None:
                    parents[u(child)] = u(parent)
                names[u(child)] = "unknown"
                continue
            if rec[0] == "file":
                continue
            if rec[0] == "flow":
                _, f, la, lp, ra, rp = rec
                if _usable(la) and _usable(ra):
                    flows[u(f)] = (_ipv4(la), lp, _ipv4(ra), rp)
                continue
            _, kind, subj, obj, ts, ex, path = rec
            if kind == "EVENT_OPEN" or obj is None:
                continue
            s, o = u(subj), u(obj)
            if strict and ((ex is None and kind != "EVENT_EXECUTE") or (path is None and kind in (
                    "EVENT_EXECUTE", "EVENT_READ", "EVENT_WRITE"))):
                continue
            name = ex if ex is not None else "unknown"
            if kind == "EVENT_FORK":
                out.append((seq, 0, "PROCESS_FORK", name, name, 0))
                parents[o] = s
                names[s] = name
                names[o] = name
            elif kind == "EVENT_EXECUTE":
                exe = path if path is not None else "unknown"
                parent = parents.get(s)
                if parent is not None:
                    fork_ts = ts - 1 if strict else 0
                    out.append((seq, 0, "PROCESS_FORK", names.get(parent, "unknown"), exe, fork_ts))
                    out.append((seq, 1, "PROCESS_LOAD", exe, exe, ts))
                    names[s] = exe
                else:
                    out.append((seq, 0, "PROCESS_LOAD", exe, exe, ts))
            elif kind in ("EVENT_READ", "EVENT_WRITE"):
                content = "FILE_READ" if kind == "EVENT_READ" else "FILE_WRITE"
                out.append((seq, 0, content, name, path if path is not None else "unknown", ts))
                names[s] = name
            else:
                names[s] = name
                flow = flows.get(o)
                if flow is not None:
                    out.append((seq, 0, "NET_CONNECT", name, flow, ts))
    return out


def _target(e):
    if e["content"] == "NET_CONNECT":
        return (tuple(e["sip"]), e["sport"], tuple(e["dip"]), e["dport"])
    if e["content"] == "PROCESS_FORK":
        return e["child_name"]
    return e["file_path"]


@pytest.mark.parametrize(
    "dialect,seed", [("trace", 1), ("trace", 2), ("cadets", 3), ("fivedirections", 4), ("theia", 5)]
)
def test_plan_matches_the_line_model(spark, tmp_path, dialect, seed):
    rnd = random.Random(seed)
    files, records = _random_capture(rnd, n_files=3, n_lines=120)
    root = str(tmp_path)
    write_captures(spark, root, [(f"{dialect}-r", dialect, files)])
    spark.conf.set("provenant.asof.bucketLines", "16")
    try:
        edges = cdm.cdm_edges(spark, root, (dialect,)).collect()
    finally:
        spark.conf.unset("provenant.asof.bucketLines")
    got = sorted((e["seq"], e["sub"], e["content"], e["proc_name"], _target(e), e["ts"]) for e in edges)
    assert all(e["host_id"] == -8915907537294502571 for e in edges)
    want = sorted(_model(records, dialect))
    assert len(want) > 50
    assert got == want
