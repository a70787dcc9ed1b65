"""Jobs over edges against edge-by-edge models. All edges are made up for the tests."""

import random

import pytest

import edge_models as models
from provenant.operators import bursts, comparison, peers, reduction, runs, summaries
from provenant.operators.edges import EDGE_TYPES
from provenant.runtime import run_dir

HOUR = models.HOUR
FIELDS = ["address", "address_1", "address_2", "address_3"]


@pytest.fixture(scope="module")
def edges():
    draw, rows = random.Random(12), []
    address = lambda: dict(zip(FIELDS, (10, 0, 0, draw.randint(1, 4))))
    for seq in range(1, 900):
        kind = draw.choice(["PROCESS_FORK", "PROCESS_LOAD", "FILE_READ", "FILE_READ", "FILE_WRITE", "NET_CONNECT"])
        pid, child = draw.choice([1, 1, 1, 2, 3, 4]), draw.randint(1, 5)
        e = dict.fromkeys(EDGE_TYPES) | {
            "line_id": 5000 - seq, "capture": draw.choice("ab"), "dialect": "trace", "file_idx": 0, "seq": seq, "sub": 0, "content": kind,
            "host_id": draw.choice([7, 8, None]), "ts": draw.randint(-2, 60) * HOUR // 4 + draw.randint(0, 1), "proc_pid": pid, "proc_ts": pid,
            "proc_name": draw.choice(["sh", "SH", None]),
        }
        if kind == "PROCESS_FORK":
            e |= {"child_pid": child, "child_ts": child, "child_name": draw.choice(["x", "y"])}
        elif kind == "NET_CONNECT":
            e |= {"sip": address(), "dip": address(), "sport": 1, "dport": draw.randint(1, 2), "direction": draw.choice(["IN", "OUT"])}
        else:
            file = draw.randint(1, 3)
            e |= {"file_id": file, "file_path": f"/{file}"}
        e["at"] = draw.choice([e["ts"], e["ts"], None])
        e["split"] = "test" if seq > 500 else "train"
        rows.append(e)
    return rows


@pytest.fixture(scope="module")
def table(spark, edges):
    columns = EDGE_TYPES | {"at": "bigint", "split": "string"}
    ddl = ", ".join(f"{c} {kind}" for c, kind in columns.items())
    return spark.createDataFrame([tuple(tuple(v.values()) if isinstance(v := e[c], dict) else v for c in columns) for e in edges], ddl).repartition(5).cache()


def results(rows, keys, values):
    rows = [r.asDict(True) for r in rows]
    found = {tuple(models.frozen(r[k]) for k in keys): tuple(r[v] for v in values) for r in rows}
    assert len(found) == len(rows)
    return found


def test_totals_of_every_level(table, edges):
    found = results(summaries.edge_totals(table).collect(), ["level", "host_id", "content", "hour"], ["n", "processes"])
    assert found == models.totals(edges)
    assert summaries.edge_totals(table.limit(0)).collect() == []


def test_bursts(table, edges):
    for gap in (HOUR // 4, HOUR // 4 + 1, HOUR):
        found = bursts.activity_bursts(table, gap).collect()
        assert results(found, [*models.PROCESS, "start_ts"], ["end_ts", "n_edges", "files", "peers"]) == models.bursts(edges, gap)


def test_peer_summaries_merge_over_batches(spark, table, edges):
    folder, want = run_dir(spark, "test-peers"), models.peers(edges)
    for batch in (0, 1, 1, 2):
        stored = peers.add_batch(spark, folder, table.filter(f"seq % 3 = {batch}"), batch)
    assert results(peers.peer_counts(stored).collect(), [*models.PROCESS, "hour"], ["n_edges", "peers"]) == want
    many = spark.range(60_000).selectExpr("'a' capture", "1 proc_pid", "1L proc_ts", "'NET_CONNECT' content", f"id % 3 * {HOUR} ts",
                                          "named_struct('address', cast(id % 20000 as int), 'address_1', 0) dip")
    for row in peers.peer_counts(peers.summarise(many)).collect():
        assert row.n_edges == (60_000 if row.hour is None else 20_000) and abs(row.peers - 20_000) <= 1000


def test_tracing_back_finds_the_same_over_reduced_edges(spark, table, edges):
    spark.conf.set("provenant.asof.bucketLines", "64")
    try:
        reduced = reduction.reduce_edges(table, run_dir(spark, "test-reduction")).collect()
    finally:
        spark.conf.unset("provenant.asof.bucketLines")
    assert results(reduced, ["line_id", "sub"], ["n_edges", "last_seq"]) == models.reduced(edges)
    assert sum(r.n_edges for r in reduced) == len(edges) > len(reduced)
    kept = {r.line_id for r in reduced}
    for capture in "ab":
        own = [e for e in edges if e["capture"] == capture]
        for pid in range(1, 6):
            for seq in (50, 333, 899):
                start = ("process", pid, pid)
                assert models.influencers(own, start, seq) == models.influencers([e for e in own if e["line_id"] in kept], start, seq)


def test_new_behaviour(table, edges):
    found = comparison.new_behaviour(table).collect()
    assert results(found, comparison.BEHAVIOUR, ["n", "first_seq", "new_process"]) == models.new_behaviour(edges)


def test_differences_count_repeats(spark):
    rows = [("a", None), ("a", None), ("b", (1,)), ("c", (2,))]
    first = spark.createDataFrame(rows, "x string, y struct<z: int>")
    second = spark.createDataFrame([*rows[1:], ("c", (2,)), ("d", None)], first.schema)
    there = comparison.edge_differences(first, second, ["x", "y"]).collect()
    back = comparison.edge_differences(second, first, ["x", "y"]).collect()
    assert {(r.x, r.n_first, r.n_second) for r in there} == {("a", 2, 1), ("c", 1, 2), ("d", 0, 1)} == {(r.x, r.n_second, r.n_first) for r in back}
    assert comparison.edge_differences(first, first, ["x", "y"]).collect() == []


def test_runs_of_reused_process_ids(spark, table, edges):
    draw = random.Random(3)
    names = ["capture", "seq", "event_name", "pid_text", "pname", "command_line", "parent_id", "ppname"]
    records = [("ab"[k % 2], k, draw.choice(["Process/Start", "Process/Stop", "Process/Start", "FileIO/Read"]),
                draw.choice(["1", "2", "3", "1,234", None]), f"p{k}", None, "9", "q") for k in draw.sample(range(1, 900), 120)]
    given = spark.createDataFrame(records, "capture string, seq long, event_name string, " + ", ".join(f"{c} string" for c in names[3:]))
    found = runs.process_runs(given, table.filter("content in ('FILE_READ', 'FILE_WRITE', 'NET_CONNECT')"))
    want = models.runs([dict(zip(names, r)) for r in records], edges)
    values = ["end_seq", *runs.STARTED, *runs.COUNTS]
    assert results(found.collect(), ["capture", "pid", "start_seq"], values) == want
