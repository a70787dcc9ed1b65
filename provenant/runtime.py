"""Session-level helpers: where jobs write, materialising, checked broadcasts.

Jobs write their tables under one shared folder: the ``provenant.work.dir``
setting when given, else the session's ``spark.checkpoint.dir``. On a cluster
that folder must be shared storage; only when neither is set (a local session,
as in tests) does this module create a private folder and register it as the
checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

WORK_DIR_CONF = "provenant.work.dir"
BROADCAST_BYTES_CONF = "provenant.broadcast.maxBytes"
DEFAULT_BROADCAST_BYTES = 1 << 30
METHOD_BYTES_CONF = "spark.sql.codegen.hugeMethodLimit"
# The JVM compiles no method of more bytes than this.
COMPILED_BYTES = 8000
# Memory of a row besides its values: keys, pointers and the hash table.
ROW_BYTES = 96


def _checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    try:
        d = sc.getCheckpointDir()
    except Exception:
        d = None
    return d or spark.conf.get("spark.checkpoint.dir", None)


def work_root(spark: SparkSession) -> str:
    """The shared folder all job outputs go under."""
    root = spark.conf.get(WORK_DIR_CONF, None) or _checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir (or provenant.work.dir) to a shared folder before running jobs"
        )
    root = tempfile.mkdtemp(prefix="provenant-")
    spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    spark.conf.set(WORK_DIR_CONF, root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; never reused, never cleared."""
    return f"{work_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def compiled(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside have no generated method that is too long for the JVM to compile.

    Rules with many branches make one, which would be interpreted line by line. With
    this limit, Spark evaluates such a step by many short methods.
    """
    before = spark.conf.get(METHOD_BYTES_CONF)
    spark.conf.set(METHOD_BYTES_CONF, str(min(int(before), COMPILED_BYTES)))
    try:
        yield
    finally:
        spark.conf.set(METHOD_BYTES_CONF, before)


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and read it back, cutting the lineage.

    Reading back from shared storage survives executor loss, unlike a cached
    or locally checkpointed frame.
    """
    last = partition_by or []
    with compiled(df.sparkSession):
        df.write.mode("overwrite").partitionBy(*last).parquet(path)
    # The schema is known, so reading back needs no footer scan or inference job, and works without rows.
    fields = sorted(df.schema.fields, key=lambda f: last.index(f.name) + 1 if f.name in last else 0)
    return df.sparkSession.read.schema(StructType(fields)).parquet(path)


def stored_before(spark: SparkSession, path: str, ddl: str, batch_id: int) -> DataFrame:
    """What the latest batch before ``batch_id`` stored under ``path``; no rows if none did.

    Batches write to ``batch_id=<id>``. One that is run again after a stop finds the
    same rows as the first time, and replaces its own.
    """
    try:
        stored = spark.read.schema(f"{ddl}, batch_id bigint").parquet(path).filter(F.col("batch_id") < batch_id)
    except AnalysisException:
        return spark.createDataFrame([], ddl)
    newest = stored.agg(F.max("batch_id")).first()[0]
    return stored.filter(F.col("batch_id") == newest).drop("batch_id")


def size_of(small: DataFrame) -> int:
    """Upper bound on the memory of ``small``'s rows when broadcast, from their text lengths."""
    texts = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in small.dtypes if kind == "string"]
    row = sum(texts, F.lit(ROW_BYTES + 8 * len(small.columns)))
    return small.agg(F.coalesce(F.sum(row.cast("bigint")), F.lit(0))).first()[0]


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", size: int | None = None) -> DataFrame:
    """Join ``big`` with a side of one row per file or split, broadcasting it while it fits.

    ``size`` is its size in bytes or an upper limit on it; without one it is
    measured. Beyond ``provenant.broadcast.maxBytes`` the join is left to
    Catalyst and adaptive execution as a shuffle join.
    """
    limit = int(big.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)))
    if (size_of(small) if size is None else size) <= limit:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
