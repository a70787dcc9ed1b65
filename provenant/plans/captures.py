"""Capture-level jobs: numbering lines, checking deliveries, slicing, batch layout.

Each public function takes ``(spark, root)`` where ``root`` is the folder
holding ``capture_files`` and the line tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from provenant.operators import packs
from provenant.runtime import materialize, run_dir
from provenant.sources.lines import (
    CDM_DIALECTS,
    FLAT_DIALECTS,
    LINE_COLUMNS,
    append_text_in_order,
    file_index,
    file_ranges,
    load_lines,
    read_table,
    slice_lines,
)
from provenant.sources.lines import capture_lines as numbered_lines

ALL_DIALECTS = (*CDM_DIALECTS, *FLAT_DIALECTS)

# Line position a capture is cut from by default (a long cadets log was cut there).
DEFAULT_SLICE_START = 3_220_000


# The capture-level results stated as SQL (DuckDB, tables as views under their names); the tests
# run them as an independent check of the jobs.
# Files: one row per delivered name, the earliest delivery giving capture and dialect;
# offsets: lines in earlier files of the same capture, in numeric suffix order.
_FILE_OFFSETS_SQL = r"""
WITH files AS (
    SELECT file_name,
           first(capture ORDER BY arrived_at, capture, dialect, host_uuid, file_id) AS capture,
           first(dialect ORDER BY arrived_at, capture, dialect, host_uuid, file_id) AS dialect,
           coalesce(try_cast(regexp_extract(file_name, '\.json\.([0-9]+)$', 1) AS INTEGER), 0) AS file_idx
    FROM capture_files
    GROUP BY file_name
),
lines AS (
    SELECT line_id, file_name, line_no, line FROM cdm_lines
    UNION ALL SELECT line_id, file_name, line_no, line FROM sysdig_lines
    UNION ALL SELECT line_id, file_name, line_no, line FROM etw_lines
),
counts AS (SELECT file_name, max(line_no) AS n_lines FROM lines GROUP BY file_name),
offsets AS (
    SELECT f.*, c.n_lines,
           coalesce(sum(c.n_lines) OVER (PARTITION BY f.capture ORDER BY f.file_idx, f.file_name
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS line_offset
    FROM files f JOIN counts c USING (file_name)
)
"""

NUMBERED_LINES_SQL = _FILE_OFFSETS_SQL + """
SELECT l.line_id, o.capture, o.dialect, o.file_idx, l.line_no, o.line_offset + l.line_no AS seq, l.line
FROM lines l JOIN offsets o USING (file_name)
"""

PACK_LAYOUT_SQL = _FILE_OFFSETS_SQL + """,
ranges AS (SELECT capture, dialect, file_idx, line_offset + 1 AS a, line_offset + n_lines AS b FROM offsets),
totals AS (
    SELECT capture,
           max(CASE WHEN dialect IN ('trace', 'cadets', 'theia', 'fivedirections') THEN 1 ELSE 0 END)
             + max(b) // 50 AS final_pack_count
    FROM ranges GROUP BY capture
),
packs AS (
    SELECT capture, file_idx, a, b, unnest(range((a - 1) // 50, b // 50 + 1)) AS pack_no FROM ranges
),
bounds AS (
    SELECT *, greatest(a, pack_no * 50) AS lo, least(b, pack_no * 50 + 49) AS hi FROM packs
)
SELECT capture, file_idx, pack_no,
       CASE WHEN lo <= hi THEN lo END AS first_seq,
       CASE WHEN lo <= hi THEN hi END AS last_seq,
       CASE WHEN lo <= hi THEN hi - lo + 1 ELSE 0 END AS n_lines,
       final_pack_count
FROM bounds JOIN totals USING (capture)
"""

FILE_CATALOGUE_SQL = r"""
WITH deliveries AS (
    SELECT capture, file_name,
           first(dialect ORDER BY arrived_at, dialect) AS dialect,
           coalesce(try_cast(regexp_extract(file_name, '\.json\.([0-9]+)$', 1) AS INTEGER), 0) AS file_idx,
           count(*) AS deliveries,
           min(arrived_at) AS first_arrival
    FROM capture_files
    GROUP BY capture, file_name
),
lines AS (
    SELECT file_name FROM cdm_lines
    UNION ALL SELECT file_name FROM sysdig_lines
    UNION ALL SELECT file_name FROM etw_lines
),
counts AS (SELECT file_name, count(*) AS n_lines FROM lines GROUP BY file_name)
SELECT d.capture, d.file_name, d.dialect, d.file_idx, d.deliveries, d.first_arrival,
       coalesce(c.n_lines, 0) AS n_lines,
       EXISTS (SELECT 1 FROM deliveries e WHERE e.capture = d.capture AND e.file_idx < d.file_idx
                                            AND e.first_arrival > d.first_arrival) AS out_of_order,
       (d.file_idx - (SELECT count(DISTINCT e.file_idx) FROM deliveries e
                      WHERE e.capture = d.capture AND e.file_idx < d.file_idx))::INTEGER AS missing_before
FROM deliveries d LEFT JOIN counts c USING (file_name)
"""


def capture_lines(spark: SparkSession, root: str) -> DataFrame:
    """Write the numbered lines table, partitioned by dialect, and return it."""
    path = f"{run_dir(spark, 'capture_lines')}/lines"
    return materialize(numbered_lines(spark, root), path, partition_by=["dialect"]).select(*LINE_COLUMNS)


def capture_file_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Each capture's part files with deliveries, line counts and order or gap problems.

    One row per distinct ``(capture, file_name)``. ``out_of_order`` flags a
    file that landed before some file with a smaller suffix;
    ``missing_before`` counts the suffixes below its own that the capture
    lacks. Both come from windows over the few files of one capture.
    """
    cf = read_table(spark, root, "capture_files")
    files = cf.groupBy("capture", "file_name").agg(
        F.min(F.struct("arrived_at", "dialect")).alias("first"),
        F.count(F.lit(1)).alias("deliveries"),
    ).select(
        "capture",
        "file_name",
        F.col("first.dialect").alias("dialect"),
        file_index(F.col("file_name")).alias("file_idx"),
        "deliveries",
        F.col("first.arrived_at").alias("first_arrival"),
    )
    counts = load_lines(spark, root).groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))
    by_idx = Window.partitionBy("capture").orderBy("file_idx")
    earlier_idx = by_idx.rangeBetween(Window.unboundedPreceding, -1)
    # Distinct suffixes below this one: rank of the suffix among the capture's distinct suffixes.
    distinct_below = F.dense_rank().over(by_idx) - 1
    out = files.join(counts, "file_name", "left").select(
        "capture",
        "file_name",
        "dialect",
        "file_idx",
        "deliveries",
        "first_arrival",
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.max("first_arrival").over(earlier_idx) > F.col("first_arrival"), F.lit(False)).alias(
            "out_of_order"
        ),
        (F.col("file_idx") - distinct_below).cast("int").alias("missing_before"),
    )
    return out


def slice_capture_lines(
    spark: SparkSession, root: str, capture: str | None = None, start: int = DEFAULT_SLICE_START, out_dir: str | None = None
) -> DataFrame:
    """Cut capture ``capture`` from line ``start`` on and append the lines as text to ``out_dir``.

    Without a capture name every capture is cut at ``start`` in one job,
    each into its own ``capture=<name>`` subfolder. Returns the cut lines.
    """
    lines = numbered_lines(spark, root)
    base = out_dir or f"{run_dir(spark, 'slice')}"
    if capture is not None:
        cut = slice_lines(lines, capture, start)
        append_text_in_order(cut, base)
        return cut
    cut = lines.filter(F.col("seq") >= F.lit(start))
    append_text_in_order(cut.select("capture", "seq", "line"), base, by_capture=True)
    return cut.select("line_id", "seq", "line")


def capture_pack_layout(spark: SparkSession, root: str) -> DataFrame:
    """The 50-line message batches of every capture, empty ones included."""
    return packs.layout_of_ranges(file_ranges(spark, root, ALL_DIALECTS))
