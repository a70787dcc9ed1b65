"""Network edges for events that were logged shortly before their socket was declared.

Lines arrive as a stream, each part file in line order. An event whose socket is known
gives an edge at once. Another waits for the next declaration of its socket in the
same file, as long as the file's clock, the latest time logged in it, is at most
``wait`` past the event's own time. After that it is a reject.

What batches hand on is small: the newest declaration of each socket, the clock of
each file, and the events that still wait. Each batch stores them under its
id and reads those of the batch before, so a batch that is run again after a stop
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from provenant.functions.parse import IPV4_TYPE, floor_div
from provenant.operators import cdm, cdm_rules
from provenant.operators.asof import asof_lookup
from provenant.operators.edges import DROP, NET_CONNECT, REJECT_COLUMNS
from provenant.runtime import materialize, stored_before
from provenant.streaming.flat import NUMBERED_LINES_DDL

FILE = cdm_rules.SCOPE
SOCKET = [*FILE, "object_uuid"]
ADDRESSES = ["sip", "dip", "sport", "dport"]
DAY_NS = 86_400_000_000_000
#: Lines of a file in which the clock is followed by one task.
CLOCK_LINES = 1 << 18
#: Turns positions around, so that looking back finds the next declaration.
LAST = 1 << 62

FLOW_DDL = f"capture string, file_idx int, object_uuid string, seq bigint, sip {IPV4_TYPE}, dip {IPV4_TYPE}, sport int, dport int"
CLOCK_DDL = "capture string, file_idx int, clock bigint"
WAITING_DDL = "line_id bigint, capture string, dialect string, file_idx int, seq bigint, object_uuid string, ts bigint, direction string, line string"
EDGE_COLUMNS = ["line_id", "capture", "seq", "ts", "direction", "flow_seq", *ADDRESSES, "late"]


def with_clock(flows: DataFrame, times: DataFrame, clocks: DataFrame) -> DataFrame:
    """``flows`` with ``clock``, the largest of ``times`` (file, seq, ts) before each in its file, and of the file's earlier clock."""
    kind = flows.select(F.struct("*").alias("flow")).schema["flow"].dataType
    rows = flows.select(*FILE, "seq", F.lit(None).cast("bigint").alias("ts"), F.struct("*").alias("flow")).unionByName(
        times.select(*FILE, "seq", "ts", F.lit(None).cast(kind).alias("flow"))
    ).withColumn("part", floor_div(F.col("seq"), CLOCK_LINES))
    within = F.max("ts").over(Window.partitionBy(*FILE, "part").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0))
    earlier = Window.partitionBy(*FILE).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*FILE, "part").agg(F.max("ts").alias("most")).select(*FILE, "part", F.max("most").over(earlier).alias("most"))
    found = rows.withColumn("within", within).filter("flow is not null").join(parts, [*FILE, "part"]).join(clocks, FILE, "left")
    return found.select("flow.*", F.greatest("within", "most", "clock").alias("clock"))


def settle_batch(lines: DataFrame, batch_id: int, out: str, wait: int = DAY_NS) -> None:
    """Write the edges and rejects that a batch of numbered lines settles, and what later ones need."""
    spark, here = lines.sparkSession, f"batch_id={batch_id}"
    recs = materialize(cdm_rules.line_faults(cdm.classify(cdm.decode_records(lines))), f"{out}/records/{here}")
    flows = cdm_rules.flow_history(recs).withColumnRenamed("uuid", "object_uuid")
    known = stored_before(spark, f"{out}/flows", FLOW_DDL, batch_id).unionByName(flows)
    clocks = stored_before(spark, f"{out}/clocks", CLOCK_DDL, batch_id)
    times = recs.filter((F.col("variant") == cdm.EVENT) & F.col("ts").isNotNull()).select(*FILE, "seq", "ts")

    nets = recs.filter((F.col("stage") == cdm_rules.PENDING) & (F.col("content") == NET_CONNECT))
    waiting = [c.split()[0] for c in WAITING_DDL.split(", ")]
    looked = materialize(asof_lookup(nets.select(*waiting), known, SOCKET, ADDRESSES, prefix="flow_"), f"{out}/looked/{here}")
    columns = [F.col(f"flow_{c}").alias(c) for c in ADDRESSES]
    at_once = looked.filter("flow_found").select(*EDGE_COLUMNS[:6], *columns, F.lit(False).alias("late"))

    now = clocks.unionByName(times.select(*FILE, F.col("ts").alias("clock"))).groupBy(*FILE).agg(F.max("clock").alias("clock"))
    now = materialize(now, f"{out}/clocks/{here}")
    # The next declaration is the latest one when looking from the end.
    back = (F.lit(LAST) - F.col("seq")).alias("seq")
    declared = with_clock(flows, times, clocks).select(*SOCKET, back, *ADDRESSES, "clock")
    unsettled = looked.filter("not flow_found").select(*waiting).unionByName(stored_before(spark, f"{out}/waiting", WAITING_DDL, batch_id))
    found = asof_lookup(unsettled.withColumn("seq", back), declared, SOCKET, [*ADDRESSES, "clock"], prefix="flow_")
    limit = F.col("ts") + F.lit(wait)
    in_time = F.coalesce(F.when(F.col("flow_found"), F.col("flow_clock")).otherwise(F.col("clock")) <= limit, F.lit(True))
    judged = found.join(now, FILE, "left").withColumns(
        {"seq": F.lit(LAST) - F.col("seq"), "flow_seq": F.lit(LAST) - F.col("flow_seq"), "in_time": in_time}
    )
    judged = materialize(judged, f"{out}/judged/{here}")
    late = judged.filter("flow_found and in_time").select(*EDGE_COLUMNS[:6], *columns, F.lit(True).alias("late"))
    at_once.unionByName(late).write.mode("overwrite").parquet(f"{out}/edges/{here}")
    rejects(judged.filter("not in_time")).write.mode("overwrite").parquet(f"{out}/rejects/{here}")
    judged.filter("not flow_found and in_time").select(*waiting).write.mode("overwrite").parquet(f"{out}/waiting/{here}")
    # Last, as a declaration of this batch must not be found by the batch itself when it is run again.
    newest = known.groupBy(*SOCKET).agg(F.max_by(F.struct("seq", *ADDRESSES), "seq").alias("flow"))
    newest.select(*SOCKET, "flow.*").write.mode("overwrite").parquet(f"{out}/flows/{here}")


def rejects(events: DataFrame) -> DataFrame:
    return events.withColumns({"severity": F.lit(DROP), "reason": F.lit("socket not declared in time")}).select(*REJECT_COLUMNS)


def start(spark: SparkSession, source: str, out: str, wait: int = DAY_NS):
    """Settle the numbered lines that have landed in ``source`` since the last call, in one batch."""
    lines = spark.readStream.schema(NUMBERED_LINES_DDL).parquet(source)
    return (
        lines.writeStream.foreachBatch(lambda df, i: settle_batch(df, i, out, wait))
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def finish(spark: SparkSession, out: str) -> DataFrame:
    """After the last line: events that still wait become rejects. Returns all edges."""
    rejects(stored_before(spark, f"{out}/waiting", WAITING_DDL, LAST)).write.mode("overwrite").parquet(f"{out}/rejects/batch_id={LAST}")
    return spark.read.parquet(f"{out}/edges").select(*EDGE_COLUMNS)
