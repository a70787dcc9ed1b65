"""Incremental ingestion of CDM captures as their part files are delivered.

The stream reads the delivery catalogue (``capture_files`` rows); the lines
themselves are read from the line table for just the files a micro-batch
makes ready. Entity state lasts one part file, so each file can be
normalised on its own once its line offset in the capture is known; what
crosses batches are the per-capture counters (lines, logs, packs) and the
files that arrived before an earlier part of their capture and wait for it.

Every micro-batch writes under ``batch_id=<id>``: its records, lookups,
edges, rejects, published packs, the files it completed (with the running
counters) and the files it holds back. Before a batch runs it reads only the
state of lower batch ids, so a batch replayed after a stop sees the same
state, takes the same files and overwrites its own folders: nothing is
published twice or skipped.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from provenant.functions.parse import floor_div
from provenant.operators import cdm, cdm_rules, messages, packs, summaries
from provenant.operators.cdm import CDM_DIALECTS_ORDER, TRACE
from provenant.plans.cdm import rejects_of
from provenant.plans.topics import TRAIN_TEST
from provenant.runtime import join_small, materialize, run_dir
from provenant.sinks.topics import publish
from provenant.sources.lines import delivered_files, read_table

log = logging.getLogger(__name__)

DELIVERY_DDL = (
    "file_id bigint, capture string, dialect string, host_uuid string, file_name string, arrived_at timestamp, "
    "n_files bigint"
)
CLOSED_DDL = "capture string"
STATE_DDL = (
    "capture string, dialect string, file_name string, file_idx int, n_lines bigint, first_seq bigint, "
    "last_seq bigint, n_edges bigint, json_count bigint, log_count bigint, pack_count bigint"
)
HELD_DDL = "capture string, dialect string, file_name string, file_idx int, first_arrival timestamp"


def _read_before(spark: SparkSession, path: str, ddl: str, batch_id: int) -> DataFrame:
    """Rows written by batches with a lower id; empty when none were."""
    try:
        df = spark.read.schema(f"{ddl}, batch_id bigint").parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], f"{ddl}, batch_id bigint")
    return df.filter(F.col("batch_id") < batch_id)


def ready_files(candidates: DataFrame, done: DataFrame, closed: DataFrame) -> DataFrame:
    """Candidate files that continue their capture without a gap, with their order.

    In a closed capture no missing part will come any more, so all are ready.

    A capture's next file is the one after its highest completed suffix (or
    suffix 0). Candidates are ready when they, in suffix order, continue from
    there without a missing suffix; the rest wait.
    """
    nxt = done.groupBy("capture").agg((F.max("file_idx") + 1).alias("next_idx"))
    ranked = candidates.join(nxt, "capture", "left").withColumn("next_idx", F.coalesce("next_idx", F.lit(0)))
    order = Window.partitionBy("capture").orderBy("file_idx")
    ranked = ranked.withColumn("k", F.row_number().over(order) - 1)
    ended = ranked.join(closed.select("capture", F.lit(True).alias("ended")).distinct(), "capture", "left")
    ready = F.col("ended").isNotNull() | (F.col("file_idx") == F.col("next_idx") + F.col("k"))
    return ended.withColumn("ready", ready).drop("k", "next_idx", "ended")


def ingest_batch(spark: SparkSession, deliveries: DataFrame, batch_id: int, root: str, out: str,
                 cutoff: int = summaries.DEFAULT_CUTOFF, split_dialects: tuple[str, ...] = (TRACE,),
                 kafka_options: dict[str, str] | None = None) -> None:
    """Number, normalise, pack and publish the part files this batch makes ready.

    A row of ``deliveries`` with ``n_files`` set is no file: it tells that its
    capture has ended, and frees the files that wait for a lost one.
    """
    here = f"batch_id={batch_id}"
    done = _read_before(spark, f"{out}/state", STATE_DDL, batch_id)
    last_held = _read_before(spark, f"{out}/held", HELD_DDL, batch_id)
    if last_held.take(1):
        newest = last_held.agg(F.max("batch_id")).first()[0]
        last_held = last_held.filter(F.col("batch_id") == newest)
    ends = deliveries.filter(F.col("n_files").isNotNull())
    ends.select("capture").write.mode("overwrite").parquet(f"{out}/closed/{here}")
    closed = _read_before(spark, f"{out}/closed", CLOSED_DDL, batch_id + 1)
    deliveries = deliveries.filter(F.col("n_files").isNull())
    arrived = delivered_files(deliveries.filter(F.col("dialect").isin(*CDM_DIALECTS_ORDER))).select(
        "capture", "dialect", "file_name", "file_idx", "first_arrival"
    )
    candidates = (
        arrived.unionByName(last_held.drop("batch_id"))
        .groupBy("capture", "dialect", "file_name", "file_idx")
        .agg(F.min("first_arrival").alias("first_arrival"))
        .join(done.select("file_name"), "file_name", "left_anti")
    )
    judged_files = materialize(ready_files(candidates, done, closed), f"{out}/candidates/{here}")
    judged_files.filter(~F.col("ready")).drop("ready").write.mode("overwrite").parquet(f"{out}/held/{here}")
    ready = judged_files.filter("ready").drop("ready")
    n_ready = ready.count()
    if n_ready == 0:
        spark.createDataFrame([], STATE_DDL).write.mode("overwrite").parquet(f"{out}/state/{here}")
        return

    # The names of a batch's few files go into the scan as a filter, so other files' row groups are skipped.
    names = [r["file_name"] for r in ready.select("file_name").collect()]
    lines = read_table(spark, root, "cdm_lines").filter(F.col("file_name").isin(names))
    sizes = lines.groupBy("file_name").agg(F.max("line_no").alias("n_lines"))
    before = done.groupBy("capture").agg(F.max("json_count").alias("base"), F.max("log_count").alias("log_base"))
    upto = Window.partitionBy("capture").orderBy("file_idx").rowsBetween(Window.unboundedPreceding, -1)
    files = (
        ready.join(sizes, "file_name", "left")
        .withColumn("n_lines", F.coalesce("n_lines", F.lit(0)).cast("bigint"))
        .join(before, "capture", "left")
        .withColumn(
            "offset",
            (F.coalesce("base", F.lit(0)) + F.coalesce(F.sum("n_lines").over(upto), F.lit(0))).cast("bigint"),
        )
    )
    files = materialize(files, f"{out}/files/{here}")
    numbered = join_small(lines, files.select("file_name", "capture", "dialect", "file_idx", "offset"), "file_name").select(
        "line_id", "capture", "dialect", "file_idx", "line_no",
        (F.col("offset") + F.col("line_no")).alias("seq"), "line",
    )
    numbered = materialize(numbered, f"{out}/lines/{here}")

    recs = cdm_rules.line_faults(cdm.classify(cdm.decode_records(numbered)))
    recs = materialize(recs, f"{out}/records/{here}")

    def keep(df: DataFrame, name: str) -> DataFrame:
        return materialize(df, f"{out}/{name}/{here}")

    judged, edges = cdm_rules.resolve(recs, keep)
    edges = materialize(edges, f"{out}/edges/{here}")
    judged = materialize(judged, f"{out}/judged/{here}")
    rejects_of(judged).write.mode("overwrite").parquet(f"{out}/rejects/{here}")

    # Split, pack and publish; a pack never spans two files, so batches pack independently.
    is_split = F.col("dialect").isin(*split_dialects)
    split = summaries.split_by_time(edges, cutoff)
    split = split.withColumn("topic", F.when(is_split, F.concat_ws("-", "capture", "split")).otherwise(F.col("capture")))
    logs = messages.to_logs(split, ("topic",))
    layout = packs.pack_layout(numbered).join(files.select("capture", "dialect").distinct(), "capture")
    layout = layout.withColumn(
        "splits", F.when(F.col("dialect").isin(*split_dialects), F.array(*[F.lit(s) for s in TRAIN_TEST]))
    )
    frame = messages.topic_frame(layout, F.col("splits"))
    packed = materialize(messages.pack_logs(frame, logs), f"{out}/packs/{here}")
    publish(packed, f"{out}/published/{here}", kafka_options)

    # Counters after each completed file, carried on from earlier batches.
    per_file = edges.groupBy("capture", "file_idx").agg(F.count(F.lit(1)).alias("n_edges"))
    upto_here = Window.partitionBy("capture").orderBy("file_idx").rowsBetween(Window.unboundedPreceding, 0)
    start_count = packs.counter_start(F.col("dialect"))
    state = files.join(per_file, ["capture", "file_idx"], "left").select(
        "capture", "dialect", "file_name", "file_idx", "n_lines",
        (F.col("offset") + 1).alias("first_seq"),
        (F.col("offset") + F.col("n_lines")).alias("last_seq"),
        F.coalesce("n_edges", F.lit(0)).cast("bigint").alias("n_edges"),
        (F.col("offset") + F.col("n_lines")).alias("json_count"),
        (F.coalesce("log_base", F.lit(0)) + F.sum(F.coalesce("n_edges", F.lit(0))).over(upto_here))
        .cast("bigint").alias("log_count"),
        (start_count + floor_div(F.col("offset") + F.col("n_lines"), packs.PACK_LINES)).alias("pack_count"),
    )
    state.write.mode("overwrite").parquet(f"{out}/state/{here}")
    log.info("batch %s: %s files ready", batch_id, n_ready)


def start(spark: SparkSession, source_dir: str, root: str, out: str, files_per_batch: int = 1, kafka_options: dict[str, str] | None = None):
    """Start ingestion over delivery-catalogue files arriving in ``source_dir``; stops when caught up."""
    deliveries = (
        spark.readStream.schema(DELIVERY_DDL)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    return (
        deliveries.writeStream.foreachBatch(lambda df, i: ingest_batch(spark, df, i, root, out, kafka_options=kafka_options))
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def stage_deliveries(deliveries: DataFrame, target: str, files: int) -> None:
    """Append catalogue rows to the stream source as ``files`` files in arrival order."""
    deliveries.repartitionByRange(files, "arrived_at").write.mode("append").parquet(target)


def capture_ingest_stream(spark: SparkSession, root: str, waves: int = 2, files_per_wave: int = 2) -> DataFrame:
    """Ingest the CDM captures as their deliveries arrive, in ``waves`` restarts.

    Deliveries land in arrival order, split into ``waves`` consecutive time
    ranges; the stream is stopped after each wave and restarted from its
    checkpoint. Returns the per-file counters: where each file's lines sit in
    its capture, its edge count and the running line, log and pack counts.
    Captures that ``capture_ends`` closes don't wait for parts that got lost.
    """
    run = run_dir(spark, "ingest_stream")
    source, out = f"{run}/source", f"{run}/out"
    files = read_table(spark, root, "capture_files").filter(F.col("dialect").isin(*CDM_DIALECTS_ORDER))
    ends = read_table(spark, root, "capture_ends").join(files.select("capture").distinct(), "capture")
    catalogue = files.unionByName(
        ends.select("capture", "n_files", F.col("ended_at").alias("arrived_at")), allowMissingColumns=True
    )
    lo, hi = catalogue.agg(F.min(F.unix_micros("arrived_at")), F.max(F.unix_micros("arrived_at"))).first()
    wave = F.floor((F.unix_micros("arrived_at") - F.lit(lo)) * waves / F.lit(hi - lo + 1))
    staged = materialize(catalogue.withColumn("wave", wave), f"{run}/catalogue")
    for w in range(waves):
        stage_deliveries(staged.filter(F.col("wave") == w).drop("wave"), source, files_per_wave)
        start(spark, source, root, out).awaitTermination()
    return spark.read.parquet(f"{out}/state").select(
        "capture", "dialect", "file_idx", "file_name", "batch_id", "first_seq", "last_seq", "n_lines", "n_edges",
        "json_count", "log_count", "pack_count",
    )

