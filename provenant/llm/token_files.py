"""A tokenized corpus as flat binary files that can be memory-mapped.

The documents are put in doc_id order over the whole corpus, encoded, and
written as one set of files per partition:

* ``NAME.ids``      token ids, unsigned little-endian, one after another; 16 bits
  wide if the vocabulary allows it, else 32
* ``NAME.offsets``  where each document starts in this file, unsigned 64-bit,
  and a last entry for the end
* ``NAME.docs``     doc_ids, signed 64-bit; documents without one come first

``index`` (Parquet) has one row per partition with its name, sizes and ``base``,
the number of ids in all partitions before it: a prefix sum over the partition
totals. Base plus offset is a document's position in the whole corpus.

A task that runs twice writes under another name, and the index only knows the
attempts that Spark committed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from provenant.llm.texts import map_batches, slices, table
from provenant.llm.vocabularies import TextEncoder, load, shipped, tokenizer_path
from provenant.runtime import materialize, run_dir
from provenant.sources.folder import open_store

#: The id appended to each document by default.
END_ID = 1

#: Ids read back at once.
READ_IDS = 1 << 20


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` (doc_id, text) with the tokenizer file and write the files; returns the index.

    ``folder`` must be on storage that all executors share. Null and empty texts
    become documents of the end id alone. Repeated doc_ids are kept, each as a
    document. Other columns are ignored.
    """
    spark = docs.sparkSession
    text = shipped(spark, tokenizer)
    width = 2 if max(load(text.value).get_vocab_size() - 1, end_id) < 1 << 16 else 4
    # The hash only spreads documents without a doc_id, or with the same one.
    ordered = (
        docs.select("doc_id", F.col("text").cast("binary").alias("text"))
        .repartitionByRange(F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first())
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex[:12]}"
        encode, end = TextEncoder(text.value, width), end_id.to_bytes(width, "little")
        store, path = open_store(folder)
        store.create_dir(path, recursive=True)
        n_docs = n_null = position = 0
        with (
            store.open_output_stream(f"{path}/{name}.ids") as ids,
            store.open_output_stream(f"{path}/{name}.offsets") as offsets,
            store.open_output_stream(f"{path}/{name}.docs") as keys,
        ):
            for batch in batches:
                for piece in slices(batch, "text"):
                    encoded = encode([t or b"" for t in piece.column("text").to_pylist()])
                    ends = position + np.cumsum([len(e) // width + 1 for e in encoded], dtype=np.int64)
                    offsets.write(np.concatenate([[position], ends[:-1]]).astype("<u8").tobytes())
                    ids.write(end.join(encoded) + end)
                    doc_ids = piece.column("doc_id")
                    keys.write(doc_ids.fill_null(0).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
                    n_docs, n_null, position = n_docs + len(encoded), n_null + doc_ids.null_count, int(ends[-1])
            offsets.write(np.array([position], "<u8").tobytes())
        row = {"part": part, "name": name, "n_docs": n_docs, "n_null": n_null, "n_tokens": position, "width": width}
        yield pa.RecordBatch.from_pylist([row] if n_docs else [], pa.schema(
            [("part", pa.int64()), ("name", pa.string()), ("n_docs", pa.int64()), ("n_null", pa.int64()), ("n_tokens", pa.int64()), ("width", pa.int64())]
        ))

    totals = materialize(
        map_batches(ordered, write, "part long, name string, n_docs long, n_null long, n_tokens long, width long"), f"{folder}/totals"
    )
    # One row per partition, so one task for the running sum is enough at any size.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return materialize(totals.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))), f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``write_token_files``: doc_id, start, n_tokens, ids.

    ``start`` counts the ids of all documents before this one in the corpus;
    ``ids`` has the document's ids as unsigned 32-bit little-endian integers.
    """
    index = spark.read.parquet(f"{folder}/index")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        mapped = isinstance(store, fs.LocalFileSystem)
        for row in (r for b in batches for r in b.to_pylist()):
            ids, offsets, keys = (
                (pa.memory_map if mapped else store.open_input_file)(f"{path}/{row['name']}.{kind}") for kind in ("ids", "offsets", "docs")
            )
            at = np.frombuffer(offsets.read(), "<u8").astype(np.int64)
            doc_ids = np.frombuffer(keys.read(), "<i8")
            group = at[:-1] // READ_IDS
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(doc_ids)]
            for a, b in zip(cuts, cuts[1:]):
                ids.seek(int(at[a]) * row["width"])
                wide = np.frombuffer(ids.read_buffer(int(at[b] - at[a]) * row["width"]), f"<u{row['width']}").astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc_ids[a:b], mask=np.arange(a, b) < row["n_null"]),
                        pa.array(at[a:b] + row["base"]),
                        pa.array(np.diff(at[a : b + 1])),
                        pa.Array.from_buffers(
                            pa.binary(), b - a,
                            [None, pa.py_buffer(((at[a : b + 1] - at[a]) * 4).astype(np.int32)), pa.py_buffer(wide)],
                        ),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    # One file per task.
    return map_batches(index.repartition(max(1, index.count())), read, "doc_id long, start long, n_tokens long, ids binary")


def tokenized_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and read them back: doc_id, start, n_tokens, ids_crc32."""
    folder = run_dir(spark, "token-files")
    write_token_files(table(spark, root, "documents"), tokenizer_path("word_bpe_49k.json"), folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
