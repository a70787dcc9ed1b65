"""Jobs that read the normalised edges: overviews, profiles of processes and comparisons.

Each takes ``(spark, root)``, ``root`` being the folder of the capture tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provenant.operators import bursts, comparison, etw, peers, reduction, runs, summaries
from provenant.operators.edges import FILE_READ, FILE_WRITE, NET_CONNECT, uniform
from provenant.plans import cdm, flat
from provenant.runtime import materialize, run_dir
from provenant.sources.lines import dialect_lines

COMPARED = [c for c in cdm.WHOLE_EDGE if c not in ("line_id", "seq", "sub")]


def timed_edges(spark: SparkSession, root: str, flat_dialects: tuple[str, ...], columns: list[str]) -> DataFrame:
    """``columns`` of the edges of all CDM captures and of the given flat ones, and ``at``, the time logged with each.

    Windows event traces have no clock.
    """
    at = F.when(F.col("dialect") == "sysdig", F.col("ts")).when(F.col("dialect") != "etw", F.col("src_ts"))
    flat_edges = uniform(flat.flat_edges(spark, root, flat_dialects, ["dialect", "ts", *columns]))
    return uniform(cdm.cdm_edges(spark, root)).unionByName(flat_edges).select(*columns, at.alias("at"))


def edge_totals_by_host_kind_hour(spark: SparkSession, root: str) -> DataFrame:
    """Edges and active processes of all captures per host, kind and hour, with totals for every level."""
    return summaries.edge_totals(timed_edges(spark, root, flat.FLAT, ["host_id", "content", "proc_pid", "proc_ts"]))


def process_activity_bursts(spark: SparkSession, root: str, gap: int = bursts.QUIET_NS) -> DataFrame:
    """Each process's activity in bursts, separated by pauses of ``gap`` nanoseconds or more."""
    found = timed_edges(spark, root, ("sysdig",), [*bursts.PROCESS, "file_id", "dip"])
    edges = materialize(found, f"{run_dir(spark, 'bursts')}/edges")
    return bursts.activity_bursts(edges, gap)


def process_peer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct peers per process, by hour and overall.

    The CDM and the sysdig captures are two batches, merged in the stored summaries.
    """
    folder = run_dir(spark, "peer_summaries")
    peers.add_batch(spark, folder, cdm.cdm_edges(spark, root), 0)
    return peers.peer_counts(peers.add_batch(spark, folder, flat.flat_edges(spark, root, ("sysdig",), [*peers.PROCESS, "ts", "content", "dip"]), 1))


def reduce_repeated_edges(spark: SparkSession, root: str) -> DataFrame:
    """The CDM graph without the repeated edges that tracing back can do without."""
    reduced = reduction.reduce_edges(cdm.cdm_edges(spark, root), run_dir(spark, "reduced_edges"))
    return reduced.select("line_id", "sub", "capture", "seq", "content", "n_edges", "last_seq")


def etw_process_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every run of a Windows process: who started it, how long it lasted, and what it used."""
    records = materialize(etw.records(dialect_lines(spark, root, ("etw",))), f"{run_dir(spark, 'etw_runs')}/records")
    acts = flat.flat_edges(spark, root, ("etw",)).filter(F.col("content").isin(FILE_READ, FILE_WRITE, NET_CONNECT))
    return runs.process_runs(records, acts)


def new_behaviour_in_test_set(spark: SparkSession, root: str, cutoff: int = summaries.DEFAULT_CUTOFF) -> DataFrame:
    """What processes of the CDM captures did from ``cutoff`` on and never before."""
    return comparison.new_behaviour(cdm.cdm_train_test_sets(spark, root, cutoff))


def compare_deliveries(spark: SparkSession, first: str, second: str) -> DataFrame:
    """The edges that the CDM captures under ``second`` gained or lost against those under ``first``.

    Each delivery is normalised for itself, so a lost declaration also shows in the
    events that needed it.
    """
    return comparison.edge_differences(cdm.cdm_edges(spark, first), cdm.cdm_edges(spark, second), COMPARED)
