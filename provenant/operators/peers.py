"""Distinct peers per process and hour, from stored summaries that merge.

A summary holds the number of network edges and a HyperLogLog sketch of the peers.
Summaries of the same process and hour merge into one, and those of its hours into
that of the process, so no earlier line is read again for a new batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provenant.functions.parse import floor_div
from provenant.operators.edges import NET_CONNECT
from provenant.operators.summaries import HOUR_NS
from provenant.runtime import materialize, stored_before

PROCESS = ["capture", "proc_pid", "proc_ts"]
SUMMARY_DDL = "capture string, proc_pid int, proc_ts bigint, hour bigint, n_edges bigint, peers binary"
#: Logarithm of a sketch's buckets: a standard error below 1%. Sketches of few peers are smaller and exact.
BUCKETS_LOG = 14


def summarise(edges: DataFrame) -> DataFrame:
    """One summary per process and hour of the network edges among ``edges``."""
    parts = [F.coalesce(F.col("dip")[f].cast("string"), F.lit("")) for f in edges.schema["dip"].dataType.names]
    nets = edges.filter(F.col("content") == NET_CONNECT).select(
        *PROCESS, floor_div(F.col("ts"), HOUR_NS).alias("hour"), F.concat_ws(".", *parts).alias("peer")
    )
    return nets.groupBy(*PROCESS, "hour").agg(F.count(F.lit(1)).alias("n_edges"), F.hll_sketch_agg("peer", BUCKETS_LOG).alias("peers"))


def merge(summaries: DataFrame, by: list[str]) -> DataFrame:
    return summaries.groupBy(*by).agg(F.sum("n_edges").alias("n_edges"), F.hll_union_agg("peers").alias("peers"))


def add_batch(spark: SparkSession, folder: str, edges: DataFrame, batch_id: int) -> DataFrame:
    """Merge the edges of a batch into the summaries stored by the batches before it, and store the result.

    A batch that is run again finds the same earlier summaries and replaces its own result.
    """
    before = stored_before(spark, folder, SUMMARY_DDL, batch_id)
    return materialize(merge(before.unionByName(summarise(edges)), [*PROCESS, "hour"]), f"{folder}/batch_id={batch_id}")


def peer_counts(summaries: DataFrame) -> DataFrame:
    """Edges and estimated distinct peers per process and hour, and per process with a null hour."""
    whole = merge(summaries, PROCESS).withColumn("hour", F.lit(None).cast("bigint"))
    rows = summaries.unionByName(whole)
    return rows.select(*PROCESS, "hour", "n_edges", F.hll_sketch_estimate("peers").alias("peers"))
