"""Runs of Windows processes: from a start to the next start or stop of the same process id.

Process ids are reused, so an event belongs to the run that held its id at that
time. That is the latest start or stop before it, found by an as-of lookup in
bounded ranges of lines: a process that runs for the whole capture fills no task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provenant.functions.parse import parse_int
from provenant.operators.asof import asof_lookup
from provenant.operators.edges import FILE_READ, FILE_WRITE, IN, OUT
from provenant.operators.etw import START, STOP

KEY = ["capture", "pid"]
STARTED = ["pname", "command_line", "parent_id", "ppname"]
COUNTS = ["reads", "writes", "receives", "sends", "files", "peers"]
#: Turns positions around, so that looking back finds the next one.
LAST = 1 << 62


def process_runs(records: DataFrame, edges: DataFrame) -> DataFrame:
    """One row per run in ``records`` (of event traces), with what it did by ``edges`` (file and network edges).

    Edges in no run make one more row per capture and process id, without a start.
    """
    bounds = records.filter(F.col("event_name").isin(START, STOP)).select(
        "capture", parse_int(F.col("pid_text")).alias("pid"), "seq", (F.col("event_name") == START).alias("starts"), *STARTED
    ).filter(F.col("pid").isNotNull())
    back = F.lit(LAST) - F.col("seq")
    ended = asof_lookup(bounds.filter("starts").withColumn("seq", back), bounds.select(*KEY, back.alias("seq")), KEY, [], prefix="end_")
    runs = ended.select(*KEY, (F.lit(LAST) - F.col("seq")).alias("start_seq"), (F.lit(LAST) - F.col("end_seq")).alias("end_seq"), *STARTED)
    acts = edges.select("capture", F.col("proc_pid").alias("pid"), "seq", "content", "direction", "file_id", "dip")
    held = asof_lookup(acts, bounds.select(*KEY, "seq", "starts"), KEY, ["starts"], prefix="run_")
    kinds = {"reads": F.col("content") == FILE_READ, "writes": F.col("content") == FILE_WRITE, "receives": F.col("direction") == IN, "sends": F.col("direction") == OUT}
    did = held.groupBy(*KEY, F.when(F.col("run_starts"), F.col("run_seq")).alias("start_seq")).agg(
        *(F.count_if(F.coalesce(c, F.lit(False))).alias(k) for k, c in kinds.items()),
        F.count_distinct("file_id").alias("files"), F.count_distinct("dip").alias("peers"),
    )
    busy = runs.join(did.filter("start_seq is not null"), [*KEY, "start_seq"], "left")
    rows = busy.unionByName(did.filter("start_seq is null"), allowMissingColumns=True)
    return rows.select(*KEY, "start_seq", "end_seq", *STARTED, *(F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS))
