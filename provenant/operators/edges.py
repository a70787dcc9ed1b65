"""The uniform provenance edge table and the rejects table.

Every normaliser produces rows of one wide edge schema: a header (host,
content, time), the acting process, and exactly one payload (child process,
file or socket); the other payloads are null. Lines that give no edge
although they are not an unmapped record go to the rejects table with a
severity: ``drop`` where the log producer skips the line, ``error`` where it
would stop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provenant.functions.parse import IPV4_TYPE

# Edge kinds (LogContent names) and network directions.
PROCESS_FORK = "PROCESS_FORK"
PROCESS_EXEC = "PROCESS_EXEC"
PROCESS_LOAD = "PROCESS_LOAD"
FILE_READ = "FILE_READ"
FILE_WRITE = "FILE_WRITE"
NET_CONNECT = "NET_CONNECT"
IN, OUT = "IN", "OUT"

EDGE = "edge"
DROP = "drop"
ERROR = "error"
UNMAPPED = "unmapped"

ORDER_COLUMNS = ["line_id", "capture", "file_idx", "seq", "sub"]
HEADER_COLUMNS = ["host_id", "content", "ts", "src_ts"]
ACTOR_COLUMNS = ["proc_pid", "proc_ts", "proc_name", "proc_cmdline"]
PROCESS_COLUMNS = ["child_pid", "child_ts", "child_name", "child_cmdline"]
FILE_COLUMNS = ["file_id", "file_path"]
NET_COLUMNS = ["sip", "dip", "sport", "dport", "direction"]

EDGE_TYPES = {
    "line_id": "bigint",
    "capture": "string",
    "dialect": "string",
    "file_idx": "int",
    "seq": "bigint",
    "sub": "int",
    "host_id": "bigint",
    "content": "string",
    "ts": "bigint",
    "src_ts": "bigint",
    "proc_pid": "int",
    "proc_ts": "bigint",
    "proc_name": "string",
    "proc_cmdline": "string",
    "child_pid": "int",
    "child_ts": "bigint",
    "child_name": "string",
    "child_cmdline": "string",
    "file_id": "bigint",
    "file_path": "string",
    "sip": IPV4_TYPE,
    "dip": IPV4_TYPE,
    "sport": "int",
    "dport": "int",
    "direction": "string",
}
EDGE_COLUMNS = list(EDGE_TYPES)

# Columns of the flat-dialect edge tables as published (no order helpers).
FLAT_EDGE_COLUMNS = [
    "line_id", "capture", "seq", "host_id", "content", "ts",
    *ACTOR_COLUMNS, *PROCESS_COLUMNS, *FILE_COLUMNS, *NET_COLUMNS,
]

REJECT_COLUMNS = ["line_id", "capture", "dialect", "file_idx", "seq", "severity", "reason", "line"]


def first_fault(checks: list[tuple[Column, str, str]]) -> Column:
    """``struct(severity, reason)`` of the first failing check, else null.

    ``checks`` is a list of ``(failed, severity, reason)`` in the order the
    rules are applied.
    """
    expr = None
    for failed, severity, reason in checks:
        val = F.struct(F.lit(severity).alias("severity"), F.lit(reason).alias("reason"))
        expr = F.when(failed, val) if expr is None else expr.when(failed, val)
    return expr


def uniform(df: DataFrame) -> DataFrame:
    """Project to the full edge schema, filling absent columns with typed nulls."""
    have = set(df.columns)
    return df.selectExpr(
        *[f"CAST({f'`{c}`' if c in have else 'NULL'} AS {t}) AS `{c}`" for c, t in EDGE_TYPES.items()]
    )


def kind_lookup(value: Column, table: dict[str, tuple[str, str | None]]) -> tuple[Column, Column]:
    """Exact, case-sensitive mapping of a type name to ``(content, direction)``."""
    content = None
    direction = None
    for name, (c, d) in table.items():
        hit = value == F.lit(name)
        content = F.when(hit, F.lit(c)) if content is None else content.when(hit, F.lit(c))
        if d is not None:
            direction = F.when(hit, F.lit(d)) if direction is None else direction.when(hit, F.lit(d))
    if direction is None:
        direction = F.lit(None).cast("string")
    return content, direction
