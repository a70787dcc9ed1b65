"""Running Python over whole texts, one bounded slice of a batch at a time.

``map_texts`` is the one way the operators here leave the JVM: texts travel as
Arrow columns of UTF-8 bytes, and a function turns a list of them into columns.
``bytes.split()`` without arguments cuts exactly at ``[\\x20\\x09-\\x0D]``, so a
word is ``[^\\x20\\x09-\\x0D]+`` and needs no decoding.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Bytes of text handed to a function at once; a longer single text comes alone.
SLICE_BYTES = 4 << 20

#: White space that separates words, as the class inside a regular expression.
SPACE = r"\x20\x09-\x0D"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


#: What a task leaves for the next ones of its job in the same Python process.
_kept: dict = {}


def kept_for(job: str) -> dict:
    """``_kept``, emptied if another job has filled it, as Spark keeps its Python processes."""
    if _kept.get("job") != job:
        _kept.clear()
        _kept["job"] = job
    return _kept


def kept() -> dict:
    return _kept


def map_batches(rows: DataFrame, function: Callable, schema: StructType | str) -> DataFrame:
    """``rows.mapInArrow``, with this package's folder on the Python workers' path."""
    job = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_for(job)
        return function(batches)

    environment, folder = rows.sparkSession.sparkContext.environment, str(Path(__file__).resolve().parents[2])
    path = environment.get("PYTHONPATH", "").split(os.pathsep)
    if folder not in path:
        environment["PYTHONPATH"] = os.pathsep.join([folder, *filter(None, path)])
    return rows.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about ``size`` bytes of ``column``."""
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def map_texts(
    docs: DataFrame,
    keep: list[Column],
    text: str,
    make: Callable[[], Callable[[list[bytes]], list]],
    fields: str,
    returned: str | None = None,
) -> DataFrame:
    """``keep`` and, beside it, the columns a Python function makes of each text.

    ``make`` runs once per task and returns the function, which takes the texts
    of a slice (null: empty) and returns one array per column of ``fields``, a
    DDL string. With ``returned``, the text comes back under that name, so jobs that
    go on with it needn't send it twice.
    """
    rows = docs.select(*keep, F.col(text).cast("binary").alias("_text"))
    kept = rows.drop("_text")
    back = [StructField(returned, StringType())] if returned else []
    schema = StructType([*kept.schema.fields, *StructType.fromDDL(fields).fields, *back])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for part in slices(batch, "_text"):
                texts = [t or b"" for t in part.column("_text").to_pylist()]
                made = [c if isinstance(c, pa.Array) else pa.array(c) for c in function(texts)]
                made += [part.column("_text").view(pa.string())] if returned else []
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *made], names=names)

    return map_batches(rows, run, schema)
