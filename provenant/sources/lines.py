"""Captured log lines: loading, numbering across a capture, slicing.

A capture is an ordered list of part files ``NAME``, ``NAME.1``, ``NAME.2``...;
the numeric suffix orders them (``.10`` after ``.9``). Every line gets ``seq``,
its 1-based position across the whole capture, which is the line counter the
normalisation rules and the 50-line message batches are defined on.

Numbering never sorts the lines. Line numbers inside a file are positions
from 1 without gaps, so ``seq = offset(file) + line_no`` where the offset is
the number of lines in earlier files of the same capture. The offsets come
from a per-file aggregate (one row per file, map-side combined) and a running
sum over the few files of each capture, joined back with a size-checked
broadcast. No step gathers a capture or a file into one task.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from provenant.runtime import join_small, materialize, size_of

LINE_TABLES = ("cdm_lines", "sysdig_lines", "etw_lines")
CDM_DIALECTS = ("trace", "cadets", "theia", "fivedirections")
FLAT_DIALECTS = ("sysdig", "etw")
DIALECT_TABLE = {
    "trace": "cdm_lines",
    "cadets": "cdm_lines",
    "theia": "cdm_lines",
    "fivedirections": "cdm_lines",
    "sysdig": "sysdig_lines",
    "etw": "etw_lines",
}

LINE_COLUMNS = ["line_id", "capture", "dialect", "file_idx", "line_no", "seq", "line"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def file_index(file_name) -> F.Column:
    """Integer suffix after ``.json.`` at the end of the name, else 0."""
    suffix = F.regexp_extract(file_name, r"\.json\.([0-9]+)$", 1)
    return F.coalesce(suffix.try_cast("int"), F.lit(0))


def delivered_files(capture_files: DataFrame) -> DataFrame:
    """One row per delivered file name; the earliest delivery wins.

    Repeated deliveries are counted in ``deliveries``. When copies disagree
    the row with the earliest ``arrived_at`` gives capture, dialect and host.
    """
    first = F.min(F.struct("arrived_at", "capture", "dialect", "host_uuid", "file_id"))
    return (
        capture_files.groupBy("file_name")
        .agg(first.alias("r"), F.count(F.lit(1)).alias("deliveries"))
        .select(
            "file_name",
            F.col("r.capture").alias("capture"),
            F.col("r.dialect").alias("dialect"),
            F.col("r.host_uuid").alias("host_uuid"),
            F.col("r.file_id").alias("file_id"),
            F.col("r.arrived_at").alias("first_arrival"),
            "deliveries",
            file_index(F.col("file_name")).alias("file_idx"),
        )
    )


def file_offsets(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per delivered file: its line count and the lines before it in its capture."""
    counts = lines.groupBy("file_name").agg(F.max("line_no").alias("n_lines"))
    before = (
        Window.partitionBy("capture")
        .orderBy("file_idx", "file_name")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        files.join(counts, "file_name")
        .withColumn("offset", F.coalesce(F.sum("n_lines").over(before), F.lit(0)).cast("bigint"))
    )


def number_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Attach capture, dialect, file_idx and ``seq`` to every line of a known file.

    Lines of files missing from the catalogue are left out. Blank, broken and
    repeated lines keep their own rows.
    """
    offsets = file_offsets(files, lines).select("file_name", "capture", "dialect", "file_idx", "offset")
    # One row per catalogued file, so the catalogue bounds the broadcast: 3 million files are under 1 GB.
    bound = size_of(files.select("file_name", "capture", "dialect", "file_idx", F.lit(0).alias("offset")))
    return join_small(lines, offsets, "file_name", size=bound).select(
        "line_id",
        "capture",
        "dialect",
        "file_idx",
        "line_no",
        (F.col("offset") + F.col("line_no")).alias("seq"),
        "line",
    )


def load_lines(spark: SparkSession, root: str, tables: tuple[str, ...] = LINE_TABLES) -> DataFrame:
    parts = [read_table(spark, root, t).select("line_id", "file_name", "line_no", "line") for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def capture_lines(
    spark: SparkSession,
    root: str,
    tables: tuple[str, ...] = LINE_TABLES,
    dialects: tuple[str, ...] | None = None,
) -> DataFrame:
    """Numbered lines of every capture whose files are in the catalogue under ``root``."""
    files = delivered_files(read_table(spark, root, "capture_files"))
    if dialects is not None:
        files = files.filter(F.col("dialect").isin(list(dialects)))
    return number_lines(files, load_lines(spark, root, tables))


def dialect_lines(spark: SparkSession, root: str, dialects: tuple[str, ...]) -> DataFrame:
    """Numbered lines of the given dialects, reading only the tables they live in."""
    tables = tuple(sorted({DIALECT_TABLE[d] for d in dialects}, key=LINE_TABLES.index))
    return capture_lines(spark, root, tables, dialects)


def dealt_out(lines: DataFrame) -> DataFrame:
    """``lines`` dealt out evenly, for work that costs more than moving them.

    A table may be one long file in a few row groups, each of which a single task
    reads, however many tasks there are.
    """
    return lines.repartition("capture", "seq")


def write_text_logs(lines: DataFrame, folder: str) -> None:
    """Write ``lines`` (file_name, line_no, line) as text, each log in a subfolder ``file_name=<name>``.

    Its part files, taken by path, hold the lines in order, so many tasks share a long log.
    """
    named = lines.select(F.coalesce("file_name", F.lit("")).alias("file_name"), "line_no", "line")
    ordered = named.repartitionByRange("file_name", "line_no").sortWithinPartitions("file_name", "line_no")
    ordered.select("file_name", "line").write.partitionBy("file_name").text(folder, lineSep="\n")


def read_text_lines(spark: SparkSession, paths: list[str], scratch: str, line_sep: str | None = None) -> DataFrame:
    """Raw JSON-lines files as ``(row_id, file_name, line_no, line)``, numbered without a sort.

    A subfolder ``file_name=<name>`` is one log in several part files. Lines end
    at ``line_sep``, or else at any line break.

    Each input split is a contiguous run of lines inside one task, and
    ``monotonically_increasing_id`` counts rows within a task. The tagged scan
    is written once under ``scratch`` so the split counts and the rows agree;
    a per-split count and minimum id, prefix-summed over the splits of each
    file, turn ids into line numbers.
    """
    texts = spark.read.text(paths, lineSep=line_sep)
    in_parts = "file_name" in texts.columns
    raw = texts.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("path"),
        F.col("file_name" if in_parts else "_metadata.file_name").cast("string").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    raw = materialize(raw, f"{scratch}/tagged")
    splits = raw.groupBy("path", "block").agg(F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first_id"))
    log = F.regexp_extract("path", "^(.*)/", 1) if in_parts else F.col("path")
    before = Window.partitionBy(log).orderBy(F.length("path"), "path", "block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    splits = materialize(splits.select("path", "block", "first_id", "offset"), f"{scratch}/splits")
    return join_small(raw, splits, ["path", "block"]).select(
        "row_id",
        "file_name",
        (F.col("offset") + F.col("row_id") - F.col("first_id") + 1).alias("line_no"),
        "line",
    )


def import_text_logs(spark: SparkSession, paths: list[str], dialect: str, root: str) -> None:
    """Write raw log files of one dialect as the tables that the jobs read, under ``root``.

    ``paths`` are files or folders of ``NAME.json``, ``NAME.json.1``...; each
    NAME is a capture. Files with other names are left out, and so are empty
    ones, which have no lines to number. Names must not repeat across folders.
    """
    is_part = F.col("file_name").rlike(r"\.json(\.[0-9]+)?$")
    lines = read_text_lines(spark, paths, f"{root}/scan").filter(is_part)
    # Ids are given once, by the write, and read from there afterwards.
    numbered = lines.select(F.monotonically_increasing_id().alias("line_id"), "file_name", "line_no", "line")
    stored = materialize(numbered, f"{root}/{DIALECT_TABLE[dialect]}.parquet")
    files = stored.select("file_name").distinct().select(
        F.monotonically_increasing_id().alias("file_id"),
        F.regexp_replace("file_name", r"\.json(\.[0-9]+)?$", "").alias("capture"),
        F.lit(dialect).alias("dialect"),
        F.lit(None).cast("string").alias("host_uuid"),
        "file_name",
        F.current_timestamp().alias("arrived_at"),
    )
    materialize(files, f"{root}/capture_files.parquet")


def import_catalogued_logs(spark: SparkSession, folder: str, files: DataFrame, root: str) -> None:
    """Write the logs in ``folder`` that ``files`` (file_name, capture, dialect) lists as the tables that the jobs read, under ``root``."""
    lines = read_text_lines(spark, [folder], f"{root}/scan", "\n").withColumnRenamed("row_id", "line_id")
    for name in LINE_TABLES:
        own = files.filter(F.col("dialect").isin([d for d, t in DIALECT_TABLE.items() if t == name])).select("file_name")
        materialize(join_small(lines, own, "file_name").select("line_id", "file_name", "line_no", "line"), f"{root}/{name}.parquet")
    catalogue = files.select(
        F.monotonically_increasing_id().alias("file_id"), "capture", "dialect", F.lit(None).cast("string").alias("host_uuid"),
        "file_name", F.current_timestamp().alias("arrived_at"),
    )
    materialize(catalogue, f"{root}/capture_files.parquet")


def file_ranges(spark: SparkSession, root: str, dialects: tuple[str, ...]) -> DataFrame:
    """``(capture, dialect, file_idx, a, b)``: the first and last ``seq`` of each catalogued file.

    Built from one row per file (the catalogue and a per-file line count), so
    batch layouts and counters never touch the lines themselves.
    """
    tables = tuple(sorted({DIALECT_TABLE[d] for d in dialects}, key=LINE_TABLES.index))
    files = delivered_files(read_table(spark, root, "capture_files")).filter(F.col("dialect").isin(list(dialects)))
    offsets = file_offsets(files, load_lines(spark, root, tables))
    return offsets.select(
        "capture", "dialect", "file_idx",
        (F.col("offset") + 1).cast("bigint").alias("a"),
        (F.col("offset") + F.col("n_lines")).cast("bigint").alias("b"),
    )


def slice_lines(lines: DataFrame, capture: str, start: int) -> DataFrame:
    """Lines of one capture from position ``start`` on, inclusive."""
    return lines.filter((F.col("capture") == capture) & (F.col("seq") >= F.lit(start))).select("line_id", "seq", "line")


def append_text_in_order(sliced: DataFrame, out_dir: str, partitions: int | None = None, by_capture: bool = False) -> None:
    """Append the lines as text, one per line, in ``seq`` order.

    Every append writes to a subfolder of its own, ``append=<time>``, so that
    the files of all appends, taken by path, hold the lines in order.
    Range partitioning on ``seq`` keeps part files in order of their part
    number and spreads the work over many tasks. With ``by_capture`` each
    capture goes to its own ``capture=<name>`` subfolder, in one job.
    """
    out_dir = f"{out_dir}/append={time.time_ns():020d}"
    n = partitions or max(1, sliced.sparkSession.sparkContext.defaultParallelism)
    keys = ["capture", "seq"] if by_capture else ["seq"]
    ordered = sliced.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    if by_capture:
        ordered.select("capture", "line").write.mode("append").partitionBy("capture").text(out_dir)
    else:
        ordered.select("line").write.mode("append").text(out_dir)
