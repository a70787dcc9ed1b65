"""Message batches of 50 input lines and the replay counters.

The producers flush a batch just before parsing every 50th line and again at
the end of each file, without resetting the line counter. So within a
capture, a file holding lines ``a..b`` publishes packs ``(a-1) div 50`` to
``b div 50``; pack ``n`` holds the edges of lines ``max(a, 50n)`` to
``min(b, 50n + 49)`` and may be empty. All of this is arithmetic on per-file
line ranges; only the edges themselves are grouped, at most 50 lines' worth
per pack.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provenant.functions.parse import floor_div
from provenant.sources.lines import CDM_DIALECTS

PACK_LINES = 50
PROGRESS_EVERY = 300_000
STRETCH_PACKS = 100_000


def counter_start(dialect_col) -> F.Column:
    """The batch counter starts at 1 in the CDM producers and 0 in the flat ones."""
    return F.when(dialect_col.isin(*CDM_DIALECTS), F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def file_ranges(lines: DataFrame) -> DataFrame:
    """``(capture, dialect, file_idx, first_seq, last_seq)`` per file, map-side combined."""
    return lines.groupBy("capture", "dialect", "file_idx").agg(
        F.min("seq").alias("a"), F.max("seq").alias("b")
    )


def pack_layout(lines: DataFrame, every: int = PACK_LINES) -> DataFrame:
    """One row per published pack, empty packs at file boundaries included."""
    return layout_of_ranges(file_ranges(lines), every)


def layout_of_ranges(ranges: DataFrame, every: int = PACK_LINES) -> DataFrame:
    """The pack layout from per-file ``(capture, dialect, file_idx, a, b)`` line ranges."""
    totals = ranges.groupBy("capture", "dialect").agg(F.max("b").alias("total"))
    # One row per file gives any number of packs: stretches of them are dealt out before they are listed.
    first, last = floor_div(F.col("a") - 1, every), floor_div(F.col("b"), every)
    stretches = ranges.select(
        "capture", "dialect", "file_idx", "a", "b", last.alias("last"),
        F.explode(F.sequence(first, last, F.lit(STRETCH_PACKS).cast("bigint"))).alias("first"),
    ).repartition("capture", "file_idx", "first")
    packs = stretches.select(
        "capture", "dialect", "file_idx", "a", "b",
        F.explode(F.sequence(F.col("first"), F.least(F.col("first") + (STRETCH_PACKS - 1), F.col("last")))).alias("pack_no"),
    )
    lo = F.greatest(F.col("a"), F.col("pack_no") * every)
    hi = F.least(F.col("b"), F.col("pack_no") * every + (every - 1))
    empty = lo > hi
    packs = packs.select(
        "capture", "dialect", "file_idx",
        F.col("pack_no").cast("bigint").alias("pack_no"),
        F.when(~empty, lo).cast("bigint").alias("first_seq"),
        F.when(~empty, hi).cast("bigint").alias("last_seq"),
        F.when(empty, F.lit(0)).otherwise(hi - lo + 1).cast("bigint").alias("n_lines"),
    )
    final = totals.select(
        "capture",
        (counter_start(F.col("dialect")) + floor_div(F.col("total"), every)).alias("final_pack_count"),
    )
    # One row per capture; adaptive execution broadcasts it once its size is known.
    return packs.join(final, "capture").drop("dialect")


def edges_per_pack(edges: DataFrame, every: int = PACK_LINES) -> DataFrame:
    """Line ids of the edges of each non-empty pack, in ``(seq, sub)`` order."""
    return (
        edges.select(
            "capture", "file_idx",
            floor_div(F.col("seq"), every).alias("pack_no"),
            F.struct("seq", "sub", "line_id").alias("k"),
        )
        .groupBy("capture", "file_idx", "pack_no")
        .agg(F.array_sort(F.collect_list("k")).alias("ks"))
        .select("capture", "file_idx", "pack_no", F.transform("ks", lambda k: k["line_id"]).alias("edge_ids"))
    )


def pack_edges(layout: DataFrame, edges: DataFrame, every: int = PACK_LINES) -> DataFrame:
    """Every pack of the layout with the ids of its edges; empty packs keep an empty list."""
    per_pack = edges_per_pack(edges, every)
    joined = layout.join(per_pack, ["capture", "file_idx", "pack_no"], "left")
    ids = F.coalesce(F.col("edge_ids"), F.array().cast("array<bigint>"))
    return joined.select(
        "capture",
        F.col("capture").alias("topic"),
        "file_idx",
        "pack_no",
        F.size(ids).cast("bigint").alias("n_logs"),
        ids.alias("edge_ids"),
    )


def run_stats(lines: DataFrame, edges: DataFrame, every: int = PACK_LINES) -> DataFrame:
    """Cumulative line, edge and batch counters at the end of each part file."""
    return stats_of_ranges(file_ranges(lines), edges, every)


def stats_of_ranges(ranges: DataFrame, edges: DataFrame, every: int = PACK_LINES) -> DataFrame:
    """Run counters from per-file line ranges and the edges."""
    per_file = edges.groupBy("capture", "file_idx").agg(F.count(F.lit(1)).alias("e"))
    upto = Window.partitionBy("capture").orderBy("file_idx").rowsBetween(Window.unboundedPreceding, 0)
    joined = ranges.join(per_file, ["capture", "file_idx"], "left")
    return joined.select(
        "capture",
        "file_idx",
        F.col("b").alias("json_count"),
        F.sum(F.coalesce(F.col("e"), F.lit(0))).over(upto).cast("bigint").alias("log_count"),
        (counter_start(F.col("dialect")) + floor_div(F.col("b"), every)).alias("pack_count"),
    )


def progress(lines: DataFrame, edges: DataFrame, every: int = PROGRESS_EVERY, pack_every: int = PACK_LINES) -> DataFrame:
    """Counters printed at each multiple ``m`` of ``every`` lines, before line ``m`` is parsed.

    ``log_count`` counts edges of lines below ``m``; the batch counter has not
    moved yet, so it reads one less than after the flush.
    """
    totals = lines.groupBy("capture", "dialect").agg(F.max("seq").alias("total"))
    marks = totals.filter(F.col("total") >= every).select(
        "capture", "dialect", F.explode(F.sequence(F.lit(1).cast("bigint"), floor_div(F.col("total"), every))).alias("k")
    )
    buckets = edges.groupBy("capture", (floor_div(F.col("seq"), every) + 1).alias("k")).agg(
        F.count(F.lit(1)).alias("e")
    )
    before = Window.partitionBy("capture").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    joined = marks.join(buckets, ["capture", "k"], "left")
    m = F.col("k") * every
    return joined.select(
        "capture",
        m.cast("bigint").alias("json_count"),
        F.sum(F.coalesce(F.col("e"), F.lit(0))).over(before).cast("bigint").alias("log_count"),
        (counter_start(F.col("dialect")) + floor_div(m, pack_every) - 1).alias("pack_count"),
    )
