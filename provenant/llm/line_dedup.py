"""Repeated lines removed from a corpus, all but one copy.

A line counts by its key: without white space at the ends, A-Z in lower case. A
long enough key found in enough documents stays only in the one with the largest
doc_id. Hashes of keys are range-partitioned and sorted by document and position,
so the keeper is the first of a run and is found by streaming through it. Runs
too long for a task are settled before, by an aggregate that combines on the map
side. Either way the result is a small bitmap per document, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from provenant.llm.texts import table
from provenant.runtime import materialize, run_dir

#: Code points a key must have, and documents it must be in, to lose its lines.
LEAST_CHARS = 20
LEAST_DOCUMENTS = 3

#: Lines of one key from which an aggregate settles it instead of a sorted run.
LONG_RUN = 500

WHITE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def drop_bitmaps(docs: DataFrame, folder: str) -> DataFrame:
    """Which lines each document of ``docs`` (doc_id, text) loses: doc_id, text_hash, n_dropped, bits.

    ``bits`` maps i to a 64-bit word for the lines from 64 * i on, a bit set for
    each lost line; words without one are left out, and so are documents that
    lose nothing. Rows that repeat a doc_id are one document, told apart by
    text_hash; those without a doc_id are too, below all others.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(lines_of(F.col("text"))).alias("pos", "line"))
    key = F.translate(F.btrim("line", F.lit(WHITE)), UPPER, LOWER)
    keyed = lines.select("doc_id", "text_hash", "pos", key.alias("key")).filter(F.char_length("key") >= LEAST_CHARS)
    # Two hashes, so that keys of a very large corpus don't meet by chance.
    found = materialize(keyed.select("doc_id", "text_hash", "pos", F.xxhash64("key").alias("h"), F.hash("key").alias("g")), f"{folder}/lines")

    order = F.col("doc_id").desc_nulls_last()
    long_runs = materialize(found.groupBy("h", "g").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper")).filter(F.col("n") >= LONG_RUN), f"{folder}/long")
    in_long = found.join(long_runs, ["h", "g"])
    spread = in_long.groupBy("h", "g", "doc_id").agg(F.lit(1).alias("one")).groupBy("h", "g").agg(F.count("*").alias("documents"))
    settled = long_runs.join(spread.filter(F.col("documents") >= LEAST_DOCUMENTS), ["h", "g"]).select("h", "g", "keeper")
    lost_long = found.join(settled, ["h", "g"]).filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))

    run = Window.partitionBy("h", "g").orderBy(order)
    streamed = (
        found.join(long_runs, ["h", "g"], "left_anti")
        .repartitionByRange("h", "g")
        .sortWithinPartitions("h", "g", order, "pos")
        .withColumn("nth_document", F.dense_rank().over(run))
        .withColumn("documents", F.max("nth_document").over(Window.partitionBy("h", "g")))
    )
    lost = streamed.filter((F.col("documents") >= LEAST_DOCUMENTS) & (F.col("nth_document") > 1))

    rows = ["doc_id", "text_hash", "pos"]
    words = (
        lost.select(*rows).unionByName(lost_long.select(*rows))
        .groupBy("doc_id", "text_hash", F.expr("pos div 64").alias("i"))
        .agg(F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("word"))
    )
    return words.groupBy("doc_id", "text_hash").agg(
        F.sum(F.bit_count("word")).cast("long").alias("n_dropped"), F.map_from_entries(F.collect_list(F.struct("i", "word"))).alias("bits")
    )


def keep_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Rows of ``docs`` as the struct ``doc`` with ``kept_text``, n_lines and n_dropped.

    A null or empty text is one empty line.
    """
    rows = docs.select(F.struct("*").alias("doc"))
    lost = bitmaps.select(F.col("doc_id").alias("lost_id"), F.col("text_hash").alias("lost_hash"), "n_dropped", "bits")
    joined = rows.join(lost, F.col("doc.doc_id").eqNullSafe(F.col("lost_id")) & (F.xxhash64("doc.text") == F.col("lost_hash")), "left")
    lines = lines_of(F.col("doc.text"))
    bit = lambda i: F.getbit(F.coalesce(F.element_at("bits", F.expr("0L") + F.floor(i / 64)), F.lit(0).cast("long")), i % 64)
    return joined.select(
        "doc",
        F.when(F.col("bits").isNull(), F.coalesce("doc.text", F.lit(""))).otherwise(F.array_join(F.filter(lines, lambda _, i: bit(i) == 0), "\n")).alias("kept_text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines gone from ``text``, and ``n_chars`` to match where there is one."""
    kept = keep_lines(docs, drop_bitmaps(docs, run_dir(docs.sparkSession, "line-dedup")))
    new = {"text": F.when(F.col("n_dropped") > 0, F.col("kept_text")).otherwise(F.col("doc.text")), "n_chars": F.when(F.col("n_dropped") > 0, F.length("kept_text").cast("long")).otherwise(F.col("doc.n_chars") if "n_chars" in docs.columns else None)}
    return kept.select(*((new[c] if c in new else F.col("doc")[c]).alias(c) for c in docs.columns))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines, lost lines and digest of what stays for every document."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    kept = keep_lines(docs, drop_bitmaps(docs, run_dir(spark, "line-dedup")))
    return kept.select("doc.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
