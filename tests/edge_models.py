"""What the jobs over edges must return, worked out edge by edge. Edges and results are dictionaries."""

from collections import Counter, defaultdict

HOUR = 3_600_000_000_000
PROCESS = ("capture", "proc_pid", "proc_ts")


def frozen(x):
    return tuple(x.items()) if isinstance(x, dict) else x


def totals(edges):
    """{(level, host_id, content, hour): (n, processes)} of edges with ``at``."""
    n, actors = Counter(), defaultdict(set)
    for e in edges:
        hour = None if e["at"] is None else e["at"] // HOUR
        for group in (("hour", e["host_id"], e["content"], hour), ("kind", e["host_id"], e["content"], None), ("host", e["host_id"], None, None), ("all", None, None, None)):
            n[group] += 1
            actors[group].add((e["host_id"], e["proc_pid"], e["proc_ts"]))
    return {g: (n[g], len(actors[g])) for g in n}


def bursts(edges, gap):
    """{(process, start_ts): (end_ts, n_edges, files, peers)}"""
    by_process, found = defaultdict(list), {}
    for e in edges:
        if e["at"] is not None:
            by_process[tuple(e[c] for c in PROCESS)].append(e)
    for process, own in by_process.items():
        own.sort(key=lambda e: e["at"])
        start = 0
        for k in range(1, len(own) + 1):
            if k == len(own) or own[k]["at"] - own[k - 1]["at"] >= gap:
                part = own[start:k]
                distinct = [len({frozen(e[c]) for e in part} - {None}) for c in ("file_id", "dip")]
                found[*process, part[0]["at"]] = (part[-1]["at"], len(part), *distinct)
                start = k
    return found


def peers(edges):
    """{(process, hour or None): (n_edges, distinct peers)}"""
    n, met = Counter(), defaultdict(set)
    for e in edges:
        if e["content"] == "NET_CONNECT":
            for hour in (e["ts"] // HOUR, None):
                key = (*(e[c] for c in PROCESS), hour)
                n[key] += 1
                met[key].add(frozen(e["dip"]))
    return {k: (n[k], len(met[k])) for k in n}


def ends(e):
    """Source and target of an edge's influence."""
    actor = ("process", e["proc_pid"], e["proc_ts"])
    if e["content"] == "PROCESS_FORK":
        return actor, ("process", e["child_pid"], e["child_ts"])
    if e["content"] == "NET_CONNECT":
        socket = ("socket", frozen(e["sip"]), frozen(e["dip"]), e["sport"], e["dport"])
        return (socket, actor) if e["direction"] == "IN" else (actor, socket)
    file = ("file", e["file_id"])
    return (actor, file) if e["content"] == "FILE_WRITE" else (file, actor)


def reduced(edges):
    """{(line_id, sub): (n_edges, last_seq)} of the kept edges."""
    last, kept, found = {}, {}, {}
    order = sorted(edges, key=lambda e: (e["capture"], e["seq"], e["sub"]))
    # All edges of one line reach their targets before any of them is judged.
    arrivals = defaultdict(list)
    for e in order:
        arrivals[e["capture"], ends(e)[1]].append(e["seq"])
    for e in order:
        source, target = ends(e)
        key, at = (e["capture"], e["content"], source, target), (e["capture"], source)
        t = last.get(key)
        if t is None or any(t < s <= e["seq"] for s in arrivals.get(at, ())):
            kept[key] = (e["line_id"], e["sub"])
            found[kept[key]] = (1, e["seq"])
        else:
            found[kept[key]] = (found[kept[key]][0] + 1, e["seq"])
        last[key] = e["seq"]
    return found


def influencers(edges, vertex, seq):
    """Every vertex from which influence reaches ``vertex`` by ``seq``."""
    latest = {vertex: seq}
    changed = True
    while changed:
        changed = False
        for e in edges:
            source, target = ends(e)
            if target in latest and latest.get(source, -1) < e["seq"] <= latest[target]:
                latest[source], changed = e["seq"], True
    return set(latest)


def runs(records, edges):
    """{(capture, pid, start_seq): (end_seq, pname, command_line, parent_id, ppname, reads, writes, receives, sends, files, peers)}"""
    bounds = defaultdict(list)
    for r in sorted(records, key=lambda r: r["seq"]):
        text = r["pid_text"] or ""
        if r["event_name"] in ("Process/Start", "Process/Stop") and text.lstrip("+-").isdigit():
            bounds[r["capture"], int(text)].append(r)
    did, found = defaultdict(list), {}
    for e in edges:
        if e["content"] in ("FILE_READ", "FILE_WRITE", "NET_CONNECT"):
            key = (e["capture"], e["proc_pid"])
            before = [r for r in bounds[key] if r["seq"] < e["seq"]]
            run = before[-1]["seq"] if before and before[-1]["event_name"] == "Process/Start" else None
            did[*key, run].append(e)
    starts = {(*key, r["seq"]): (own[k + 1]["seq"] if k + 1 < len(own) else None, r["pname"], r["command_line"], r["parent_id"], r["ppname"])
              for key, own in bounds.items() for k, r in enumerate(own) if r["event_name"] == "Process/Start"}
    for key in {*starts, *did}:
        own = did.get(key, [])
        count = lambda c, v: sum(e[c] == v for e in own)
        found[key] = (*starts.get(key, (None,) * 5), count("content", "FILE_READ"), count("content", "FILE_WRITE"), count("direction", "IN"), count("direction", "OUT"),
                      *(len({frozen(e[c]) for e in own} - {None}) for c in ("file_id", "dip")))
    return found


def new_behaviour(edges):
    """{behaviour: (n, first_seq, new_process)} of edges with ``split``."""
    tested, trained, names = defaultdict(list), set(), set()
    for e in edges:
        net = e["content"] == "NET_CONNECT"
        target = None if net else e["child_name"] if e["content"] == "PROCESS_FORK" else e["file_path"]
        key = (e["capture"], e["proc_name"], e["content"], e["direction"], target, frozen(e["dip"]) if net else None, e["dport"] if net else None)
        if e["split"] == "test":
            tested[key].append(e["seq"])
        else:
            trained.add(key)
            names.add(key[:2])
    return {k: (len(s), min(s), k[:2] not in names) for k, s in tested.items() if k not in trained}
