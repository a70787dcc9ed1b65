"""Train/test split and graph summaries over the edge table.

All of these are grouped aggregates that Spark combines map-side before the
shuffle, so a hot process, file or socket costs one partial row per task, not
its raw edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provenant.functions.parse import floor_div
from provenant.operators.edges import FILE_READ, FILE_WRITE, NET_CONNECT, PROCESS_EXEC, PROCESS_FORK, PROCESS_LOAD

# Default train/test cutoff for trace captures: 2018-04-13 15:25:25.72 UTC in nanoseconds.
DEFAULT_CUTOFF = 1523633125720000000
HOUR_NS = 3_600_000_000_000
PROCESS_KINDS = (PROCESS_FORK, PROCESS_EXEC, PROCESS_LOAD)


def split_by_time(edges: DataFrame, cutoff: int = DEFAULT_CUTOFF, on: str = "ts") -> DataFrame:
    """Label each edge ``train`` (time before the cutoff, or none) or ``test`` (at or after)."""
    return edges.withColumn("split", F.when(F.col(on) >= F.lit(cutoff), F.lit("test")).otherwise(F.lit("train")))


def counts_by_split_and_kind(split_edges: DataFrame) -> DataFrame:
    return split_edges.groupBy("split", "content").agg(F.count(F.lit(1)).alias("n"))


def hourly_counts(edges: DataFrame) -> DataFrame:
    """Edges per UTC hour of their own logged time and kind (exact integer floor)."""
    hour = (F.col("ts") - F.pmod(F.col("ts"), F.lit(HOUR_NS))) / F.lit(HOUR_NS)
    return (
        edges.select(hour.cast("bigint").alias("hour"), "content")
        .groupBy("hour", "content")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def edge_totals(edges: DataFrame) -> DataFrame:
    """Edges and active processes per host, kind and hour of ``at`` (ns), and the totals of every level.

    Edges are first counted per process, so all levels come from one small table.
    An edge without a host or time belongs to a group of its own.
    """
    actor = F.struct("host_id", "proc_pid", "proc_ts").alias("actor")
    counted = edges.select("host_id", "content", floor_div(F.col("at"), HOUR_NS).alias("hour"), actor).groupBy(
        "host_id", "content", "hour", "actor"
    ).agg(F.count(F.lit(1)).alias("n"))
    levels = {"hour": ["host_id", "content", "hour"], "kind": ["host_id", "content"], "host": ["host_id"], "all": []}
    totals = counted.groupingSets(list(levels.values()), "host_id", "content", "hour").agg(
        F.grouping_id().alias("grouped"), F.sum("n").alias("n"), F.count_distinct("actor").alias("processes")
    )
    # The grouping id has a bit for each column that a level leaves out, the last column's being the lowest.
    level = F.create_map(*[F.lit(x) for k, name in enumerate(levels) for x in ((1 << k) - 1, name)])
    return totals.select(level[F.col("grouped").cast("int")].alias("level"), "host_id", "content", "hour", "n", "processes")


def counts_by_host(edges: DataFrame) -> DataFrame:
    return edges.groupBy("host_id", "content", "direction").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def process_vertices(edges: DataFrame) -> DataFrame:
    """Process vertices from actor ends of all edges and child ends of process edges."""
    actors = edges.select(
        "host_id",
        F.col("proc_pid").alias("pid"),
        F.col("proc_ts").alias("pid_ts"),
        F.col("proc_name").alias("name"),
        F.lit(1).alias("a"),
        F.lit(0).alias("c"),
    )
    children = edges.filter(F.col("content").isin(*PROCESS_KINDS)).select(
        "host_id",
        F.col("child_pid").alias("pid"),
        F.col("child_ts").alias("pid_ts"),
        F.col("child_name").alias("name"),
        F.lit(0).alias("a"),
        F.lit(1).alias("c"),
    )
    # Names are first reduced to one row per (vertex, name), so the name set
    # of a busy vertex is built from distinct values only.
    per_name = actors.unionByName(children).groupBy("host_id", "pid", "pid_ts", "name").agg(
        F.sum("a").alias("a"), F.sum("c").alias("c")
    )
    return per_name.groupBy("host_id", "pid", "pid_ts").agg(
        F.array_sort(F.collect_list("name")).alias("names"),
        F.sum("a").cast("bigint").alias("as_actor"),
        F.sum("c").cast("bigint").alias("as_child"),
    )


def file_vertices(edges: DataFrame) -> DataFrame:
    files = edges.filter(F.col("content").isin(FILE_READ, FILE_WRITE))
    per_path = files.groupBy("host_id", "file_id", "file_path").agg(
        F.count_if(F.col("content") == FILE_READ).alias("r"),
        F.count_if(F.col("content") == FILE_WRITE).alias("w"),
    )
    counts = per_path.groupBy("host_id", "file_id").agg(
        F.array_sort(F.collect_list("file_path")).alias("paths"),
        F.sum("r").cast("bigint").alias("reads"),
        F.sum("w").cast("bigint").alias("writes"),
    )
    actors = (
        files.select("host_id", "file_id", "proc_pid", "proc_ts")
        .distinct()
        .groupBy("host_id", "file_id")
        .agg(F.count(F.lit(1)).alias("actors"))
    )
    return counts.join(actors, ["host_id", "file_id"])


SOCKET_KEY = ["host_id", "sip", "dip", "sport", "dport", "direction"]


def socket_pairs(edges: DataFrame) -> DataFrame:
    nets = edges.filter(F.col("content") == NET_CONNECT)
    counts = nets.groupBy(*SOCKET_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    procs = (
        nets.select(*SOCKET_KEY, "proc_pid", "proc_ts")
        .distinct()
        .groupBy(*SOCKET_KEY)
        .agg(F.count(F.lit(1)).alias("processes"))
    )
    joined = counts.join(procs, [counts[k].eqNullSafe(procs[k]) for k in SOCKET_KEY])
    return joined.select(*[counts[k] for k in SOCKET_KEY], "n", "processes", "first_ts", "last_ts")


def reject_counts(rejects: DataFrame, lines: DataFrame) -> DataFrame:
    per_capture = lines.groupBy("capture").agg(F.count(F.lit(1)).alias("lines"))
    counts = rejects.groupBy("capture", "severity").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(per_capture, "capture").select(
        "capture", "severity", "n", "lines", (F.col("n") / F.col("lines")).alias("share")
    )
