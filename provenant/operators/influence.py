"""Backward tracing through provenance edges: what could have influenced an execution.

Influence follows the data: from a parent to its child, from a file or socket to
the process that reads it, from a process to the file or socket it writes. It
also follows time, so along a path the edges' ``seq`` never falls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provenant.operators.edges import FILE_READ, FILE_WRITE, IN, NET_CONNECT, PROCESS_FORK, PROCESS_LOAD
from provenant.runtime import materialize

VERTEX_COLUMNS = ["kind", "pid", "pid_ts", "file_id", "sip", "dip", "sport", "dport"]


def _vertex(edges: DataFrame, kind: str, **columns: str) -> Column:
    """A vertex as one struct; the columns of other kinds are null."""
    types = {"pid": "proc_pid", "pid_ts": "proc_ts"}
    parts = [
        F.col(columns[c]) if c in columns else F.lit(None).cast(edges.schema[types.get(c, c)].dataType)
        for c in VERTEX_COLUMNS[1:]
    ]
    return F.struct(F.lit(kind).alias("kind"), *[part.alias(c) for part, c in zip(parts, VERTEX_COLUMNS[1:])])


def influences(edges: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(capture, seq, source, target)`` and the columns in ``keep``: one influence per edge."""
    actor = _vertex(edges, "process", pid="proc_pid", pid_ts="proc_ts")
    child = _vertex(edges, "process", pid="child_pid", pid_ts="child_ts")
    file = _vertex(edges, "file", file_id="file_id")
    socket = _vertex(edges, "socket", sip="sip", dip="dip", sport="sport", dport="dport")
    content = F.col("content")
    other = F.when(content == PROCESS_FORK, child).when(content == NET_CONNECT, socket).otherwise(file)
    outward = content.isin(PROCESS_FORK, FILE_WRITE) | ((content == NET_CONNECT) & (F.col("direction") != IN))
    known = edges.filter(content.isin(PROCESS_FORK, PROCESS_LOAD, FILE_READ, FILE_WRITE, NET_CONNECT))
    return known.select(
        "capture", "seq", *keep,
        F.when(outward, actor).otherwise(other).alias("source"),
        F.when(outward, other).otherwise(actor).alias("target"),
    )


def trace_back(edges: DataFrame, folder: str, alerts: DataFrame | None = None) -> DataFrame:
    """Every vertex from which influence reaches an alerting execute, one row per capture and vertex.

    ``alerts`` names the execute of each capture by ``(capture, seq)``, by default
    its last one; captures without an execute give no rows. ``last_seq`` is the
    latest ``seq`` at which the vertex could begin to have influence.

    Each round looks one edge further back, but only from vertices that the
    round before has found or found to matter later. Rounds are written under
    ``folder``; only the number of their rows comes to the driver.
    """
    loads = edges.filter(F.col("content") == PROCESS_LOAD)
    if alerts is None:
        alerts = loads.groupBy("capture").agg(F.max("seq").alias("seq"))
    start = loads.join(alerts.select("capture", "seq"), ["capture", "seq"], "left_semi").select(
        "capture", _vertex(edges, "process", pid="proc_pid", pid_ts="proc_ts").alias("vertex"), F.col("seq").alias("last_seq")
    )
    found = newest = materialize(start, f"{folder}/start")
    ends = found.select("capture", F.col("last_seq").alias("end_seq"))
    steps = influences(edges).join(ends, "capture").filter("seq <= end_seq").drop("end_seq")
    steps = materialize(steps, f"{folder}/influences")
    n = 0
    while not newest.isEmpty():
        n += 1
        reached = (
            steps.join(newest.withColumnRenamed("vertex", "target"), ["capture", "target"])
            .filter("seq <= last_seq")
            .groupBy("capture", F.col("source").alias("vertex"))
            .agg(F.max("seq").alias("new_seq"))
        )
        merged = found.join(reached, ["capture", "vertex"], "full").select(
            "capture", "vertex",
            F.greatest("last_seq", "new_seq").alias("last_seq"),
            (F.col("last_seq").isNull() | F.coalesce(F.col("new_seq") > F.col("last_seq"), F.lit(False))).alias("is_new"),
        )
        merged = materialize(merged, f"{folder}/round-{n}")
        found, newest = merged.drop("is_new"), merged.filter("is_new").drop("is_new")
    return found.select("capture", "vertex.*", "last_seq")
