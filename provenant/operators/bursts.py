"""Bursts of activity: a process's edges between two quiet spells.

Two edges of one time cell as wide as the quiet spell are always in one burst.
So a process is reduced to a row per cell before its cells are put in order: their
number grows with the time that a capture spans, not with its edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provenant.functions.parse import floor_div

PROCESS = ["capture", "proc_pid", "proc_ts"]
QUIET_NS = 3_600_000_000_000


def activity_bursts(edges: DataFrame, gap: int = QUIET_NS) -> DataFrame:
    """One row per burst of ``edges`` (``PROCESS``, ``at`` in ns, ``file_id``, ``dip``); a pause of ``gap`` or more ends one.

    Edges without a time don't count. ``files`` and ``peers`` are distinct numbers.
    """
    timed = edges.filter(F.col("at").isNotNull()).withColumn("cell", floor_div(F.col("at"), gap))
    cells = timed.groupBy(*PROCESS, "cell").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy(*PROCESS).orderBy("cell")
    pause = F.col("first") - F.lag("last").over(order)
    begins = F.when(F.coalesce(pause >= gap, F.lit(True)), F.col("first"))
    placed = cells.withColumn("begins", begins).withColumn("start_ts", F.last("begins", ignorenulls=True).over(order))
    burst = [*PROCESS, "start_ts"]
    spans = placed.groupBy(*burst).agg(F.max("last").alias("end_ts"), F.sum("n").alias("n_edges"))
    # A process may use the same file in many cells, but each cell sends it once.
    used = timed.select(*PROCESS, "cell", "file_id", "dip").distinct().join(placed.select(*PROCESS, "cell", "start_ts"), [*PROCESS, "cell"])
    distinct = used.groupBy(*burst).agg(F.count_distinct("file_id").alias("files"), F.count_distinct("dip").alias("peers"))
    return spans.join(distinct, burst).select(*burst, "end_ts", "n_edges", "files", "peers")
