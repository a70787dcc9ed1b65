"""Jobs over the flat dialects (sysdig and Windows event traces).

Each public function takes ``(spark, root)`` where ``root`` is the folder
holding the input tables (``capture_files``, ``sysdig_lines``,
``etw_lines``...) and returns a DataFrame. Jobs that publish tables write
them under a fresh run folder in the session's shared work folder (see
``provenant.runtime``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provenant.operators import etw, packs, summaries, sysdig
from provenant.operators.edges import (
    DROP,
    EDGE,
    ERROR,
    FILE_READ,
    FILE_WRITE,
    FLAT_EDGE_COLUMNS,
    NET_CONNECT,
    PROCESS_EXEC,
    PROCESS_FORK,
    REJECT_COLUMNS,
    uniform,
)
from provenant.runtime import materialize, run_dir
from provenant.sources.lines import dealt_out, dialect_lines

FLAT = ("sysdig", "etw")
ACTOR = ["proc_pid", "proc_ts", "proc_name", "proc_cmdline"]
CHILD = ["child_pid", "child_ts", "child_name", "child_cmdline"]
NET = ["sip", "dip", "sport", "dport", "direction"]
HEAD = ["line_id", "capture", "seq", "host_id", "content", "ts"]

_NORMALIZERS = {"sysdig": sysdig.normalize, "etw": etw.normalize}


# --- building blocks -------------------------------------------------------


def judge(lines: DataFrame, dialects: tuple[str, ...] = FLAT) -> DataFrame:
    """Outcome and edge columns of numbered lines holding any of the flat dialects."""
    out = None
    for d in dialects:
        j = _NORMALIZERS[d](lines.filter(F.col("dialect") == d))
        out = j if out is None else out.unionByName(j)
    return out


def judged_lines(spark: SparkSession, root: str, dialects: tuple[str, ...] = FLAT, host: str | None = None) -> DataFrame:
    """Every line of the given flat dialects with its outcome and edge columns.

    ``host`` is the address of the logged machine, where it isn't the dialect's default.
    """
    given = {"host": host} if host else {}
    out = None
    for d in dialects:
        j = _NORMALIZERS[d](dealt_out(dialect_lines(spark, root, (d,))), **given)
        out = j if out is None else out.unionByName(j)
    return out


def slim(judged: DataFrame) -> DataFrame:
    """Keep the raw text only on rejected lines; edges and skipped records do not need it."""
    return judged.withColumn("line", F.when(F.col("outcome").isin(DROP, ERROR), F.col("line")))


def stored_judged(
    spark: SparkSession, root: str, dialects: tuple[str, ...] = FLAT, job: str = "flat", columns: list[str] | None = None
) -> DataFrame:
    """The judged lines written once to the work folder and read back.

    With ``columns``, only the outcome and these are worked out and stored.

    Jobs start from this stored table, so the JSON is parsed once and each
    branch (edges, rejects, counters) filters a plain ``outcome`` column. A
    filter on lines judged in the same plan would be pushed down to them, and
    derive every rule, and the JSON below it, once per use in its condition.
    """
    judged = slim(judged_lines(spark, root, dialects))
    wanted = judged if columns is None else judged.select(*dict.fromkeys(["outcome", *columns]))
    return materialize(wanted, f"{run_dir(spark, job)}/judged")


def edges_of(judged: DataFrame) -> DataFrame:
    return uniform(judged.filter(F.col("outcome") == EDGE))


def rejects_of(judged: DataFrame) -> DataFrame:
    return (
        judged.filter(F.col("outcome").isin(DROP, ERROR))
        .withColumnRenamed("outcome", "severity")
        .select(*REJECT_COLUMNS)
    )


def write_edges_and_rejects(judged: DataFrame, run: str) -> tuple[DataFrame, DataFrame]:
    """Write the edge and reject tables from one decode of the lines."""
    judged = materialize(slim(judged), f"{run}/judged")
    edges = materialize(edges_of(judged), f"{run}/edges")
    rejects = materialize(rejects_of(judged), f"{run}/rejects")
    return edges, rejects


def flat_edges(
    spark: SparkSession, root: str, dialects: tuple[str, ...] = FLAT, columns: list[str] | None = None
) -> DataFrame:
    """The edges of the given flat dialects, with all columns or those of ``columns``."""
    edges = edges_of(stored_judged(spark, root, dialects, columns=columns))
    return edges if columns is None else edges.select(*columns)


# --- sysdig ----------------------------------------------------------------


def sysdig_records(spark: SparkSession, root: str) -> DataFrame:
    return sysdig.records(dialect_lines(spark, root, ("sysdig",)))


def classify_sysdig_events(spark: SparkSession, root: str) -> DataFrame:
    recs = sysdig.classify(sysdig.records(dialect_lines(spark, root, ("sysdig",))))
    return recs.filter(F.col("content").isNotNull()).select("line_id", "seq", "evt_type", "content", "direction")


def _edges_of_kind(spark, root, dialect, kinds, cols, event_types=None) -> DataFrame:
    judged = stored_judged(spark, root, (dialect,), columns=["content", "event_type", *cols])
    e = judged.filter((F.col("outcome") == EDGE) & F.col("content").isin(*kinds))
    if event_types is not None:
        e = e.filter(F.col("event_type").isin(*event_types))
    return e.select(*cols)


def sysdig_process_edges(spark: SparkSession, root: str) -> DataFrame:
    return _edges_of_kind(spark, root, "sysdig", (PROCESS_FORK, PROCESS_EXEC), HEAD + ACTOR + CHILD)


def sysdig_file_edges(spark: SparkSession, root: str) -> DataFrame:
    return _edges_of_kind(spark, root, "sysdig", (FILE_READ, FILE_WRITE), HEAD + ACTOR + ["file_id", "file_path"])


def sysdig_net_edges(spark: SparkSession, root: str) -> DataFrame:
    return _edges_of_kind(spark, root, "sysdig", (NET_CONNECT,), HEAD + ACTOR + NET)


def _rejects_job(spark: SparkSession, root: str, dialect: str) -> DataFrame:
    judged = stored_judged(spark, root, (dialect,), f"{dialect}_rejects", [c for c in REJECT_COLUMNS if c != "severity"])
    rejects = materialize(rejects_of(judged), f"{run_dir(spark, dialect + '_rejects')}/rejects")
    return rejects.select("line_id", "seq", "severity", "reason", "line")


def sysdig_rejects(spark: SparkSession, root: str) -> DataFrame:
    return _rejects_job(spark, root, "sysdig")


def _normalize_job(spark: SparkSession, root: str, dialect: str) -> DataFrame:
    edges, _ = write_edges_and_rejects(judged_lines(spark, root, (dialect,)), run_dir(spark, f"normalize_{dialect}"))
    return edges.select(*FLAT_EDGE_COLUMNS)


def normalize_sysdig_edges(spark: SparkSession, root: str) -> DataFrame:
    return _normalize_job(spark, root, "sysdig")


def split_flat_edges_by_time(spark: SparkSession, root: str, cutoff: int = summaries.DEFAULT_CUTOFF) -> DataFrame:
    """Label sysdig edges train or test and write them partitioned by split."""
    labelled = summaries.split_by_time(flat_edges(spark, root, ("sysdig",)), cutoff)
    written = materialize(labelled, f"{run_dir(spark, 'split_sysdig')}/edges", partition_by=["split"])
    return written.select("line_id", "ts", "split")


def edge_counts_by_split_and_kind(spark: SparkSession, root: str, cutoff: int = summaries.DEFAULT_CUTOFF) -> DataFrame:
    labelled = summaries.split_by_time(flat_edges(spark, root, ("sysdig",), ["ts", "content"]), cutoff)
    return summaries.counts_by_split_and_kind(labelled)


def sysdig_time_window_counts(spark: SparkSession, root: str) -> DataFrame:
    return summaries.hourly_counts(flat_edges(spark, root, ("sysdig",), ["ts", "content"]))


# --- Windows event traces --------------------------------------------------


def etw_records(spark: SparkSession, root: str) -> DataFrame:
    return etw.records(dialect_lines(spark, root, ("etw",)))


def classify_etw_events(spark: SparkSession, root: str) -> DataFrame:
    recs = etw.classify(etw.decode_records(dialect_lines(spark, root, ("etw",))).filter("is_object"))
    return recs.filter(F.col("content").isNotNull()).select("line_id", "seq", "event_name", "content", "direction")


def etw_start_edges(spark: SparkSession, root: str) -> DataFrame:
    return _edges_of_kind(spark, root, "etw", (PROCESS_EXEC,), HEAD + ACTOR + CHILD, (etw.START,))


def etw_stop_edges(spark: SparkSession, root: str) -> DataFrame:
    return _edges_of_kind(spark, root, "etw", (PROCESS_EXEC,), HEAD + ACTOR + CHILD, (etw.STOP,))


def etw_file_edges(spark: SparkSession, root: str) -> DataFrame:
    return _edges_of_kind(spark, root, "etw", (FILE_READ, FILE_WRITE), HEAD + ACTOR + ["file_id", "file_path"])


def etw_net_edges(spark: SparkSession, root: str) -> DataFrame:
    return _edges_of_kind(spark, root, "etw", (NET_CONNECT,), HEAD + ACTOR + NET)


def etw_rejects(spark: SparkSession, root: str) -> DataFrame:
    return _rejects_job(spark, root, "etw")


def normalize_etw_edges(spark: SparkSession, root: str) -> DataFrame:
    return _normalize_job(spark, root, "etw")


# --- both flat dialects ----------------------------------------------------


def flat_edge_counts_by_host(spark: SparkSession, root: str) -> DataFrame:
    return summaries.counts_by_host(flat_edges(spark, root, columns=["host_id", "content", "direction", "ts"]))


def flat_file_vertices(spark: SparkSession, root: str) -> DataFrame:
    columns = ["host_id", "content", "proc_pid", "proc_ts", "file_id", "file_path"]
    return summaries.file_vertices(flat_edges(spark, root, columns=columns))


def flat_process_vertices(spark: SparkSession, root: str) -> DataFrame:
    columns = ["host_id", "content", "proc_pid", "proc_ts", "proc_name", "child_pid", "child_ts", "child_name"]
    return summaries.process_vertices(flat_edges(spark, root, columns=columns))


def flat_socket_pairs(spark: SparkSession, root: str) -> DataFrame:
    return summaries.socket_pairs(flat_edges(spark, root, columns=["content", "ts", "proc_pid", "proc_ts", *summaries.SOCKET_KEY]))


def flat_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    judged = stored_judged(spark, root, job="flat_reject_counts")
    return summaries.reject_counts(rejects_of(judged), judged)


def flat_run_stats(spark: SparkSession, root: str) -> DataFrame:
    judged = stored_judged(spark, root, job="flat_run_stats")
    return packs.run_stats(judged, edges_of(judged))


def flat_progress_counters(spark: SparkSession, root: str, every: int = packs.PROGRESS_EVERY) -> DataFrame:
    judged = stored_judged(spark, root, job="flat_progress")
    return packs.progress(judged, edges_of(judged), every)


def pack_flat_edges(spark: SparkSession, root: str) -> DataFrame:
    judged = stored_judged(spark, root, job="pack_flat")
    return packs.pack_edges(packs.pack_layout(judged), edges_of(judged))
