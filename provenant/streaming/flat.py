"""Incremental normalisation of the flat dialects (sysdig and Windows event traces).

Flat lines carry no state between them, so a micro-batch of numbered lines
is normalised exactly like the batch job. Each micro-batch is judged once
(written to the output folder) and split into edges and rejects, each
written under ``batch_id=<id>``. A replayed batch gets the same id and the
same input files from the stream's checkpoint and overwrites its own
folders, so after a stop and restart no line is repeated or skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provenant.operators.edges import FLAT_EDGE_COLUMNS, REJECT_COLUMNS
from provenant.plans import flat
from provenant.runtime import materialize, run_dir
from provenant.sources.lines import LINE_COLUMNS, dialect_lines

NUMBERED_LINES_DDL = (
    "line_id bigint, capture string, dialect string, file_idx int, line_no bigint, seq bigint, line string"
)


def normalize_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Judge one micro-batch of numbered lines and write its edges and rejects."""
    # A batch is often a single file, which a single task reads: its lines are dealt out to be judged.
    dealt = batch.repartition(batch.sparkSession.sparkContext.defaultParallelism, "capture", "seq")
    judged = materialize(flat.slim(flat.judge(dealt)), f"{out}/judged/batch_id={batch_id}")
    flat.edges_of(judged).write.mode("overwrite").parquet(f"{out}/edges/batch_id={batch_id}")
    flat.rejects_of(judged).select(*REJECT_COLUMNS).write.mode("overwrite").parquet(
        f"{out}/rejects/batch_id={batch_id}"
    )


def start(spark: SparkSession, source_dir: str, out: str, files_per_batch: int = 1):
    """Start the stream over numbered-line Parquet files arriving in ``source_dir``.

    Runs until the files present at start are processed (``availableNow``);
    the checkpoint under ``out`` lets the next call pick up where this one
    stopped.
    """
    lines = (
        spark.readStream.schema(NUMBERED_LINES_DDL)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    return (
        lines.writeStream.foreachBatch(lambda df, i: normalize_batch(df, i, out))
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def stage_lines(lines: DataFrame, target: str, files: int) -> None:
    """Append numbered lines to a stream source folder as ``files`` files in line order."""
    lines.select(*LINE_COLUMNS).repartitionByRange(files, "capture", "seq").write.mode("append").parquet(target)


def flat_normalize_stream(spark: SparkSession, root: str, waves: int = 2, files_per_wave: int = 4) -> DataFrame:
    """Stream the sysdig and Windows lines through the normaliser in arrival waves.

    The lines of each capture arrive in ``waves`` consecutive ranges of
    ``seq``; the stream is stopped after each wave and restarted from its
    checkpoint when the next wave has landed. Returns the appended edges.
    """
    run = run_dir(spark, "flat_stream")
    source, out = f"{run}/source", f"{run}/out"
    lines = dialect_lines(spark, root, flat.FLAT)
    sizes = lines.groupBy("capture").agg(F.max("seq").alias("n"))
    lines = materialize(lines.join(sizes, "capture"), f"{run}/numbered")
    wave = F.floor((F.col("seq") - 1) * waves / F.col("n"))
    for w in range(waves):
        stage_lines(lines.filter(wave == w), source, files_per_wave)
        start(spark, source, out).awaitTermination()
    edges = spark.read.parquet(f"{out}/edges")
    return edges.select(*FLAT_EDGE_COLUMNS).select(
        "line_id", "capture", "seq", "content", "ts", "proc_pid", "proc_ts"
    )
