"""Sources mixed to target weights, evenly from beginning to end.

The mix is a row of equal slots. Each source gets as many as hold its target, one
at least. Slot numbers with their bits reversed, the van der Corput points, are
dealt to the sources in runs, and the points of a run lie at even distances. The n-th slot of
a source takes the n-th block of as many words from its documents, laid end to
end in shuffled order and begun again after the last.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from provenant.llm.texts import SPACE, table
from provenant.runtime import materialize, run_dir

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Times a source may be read at most.
MOST_PASSES = 3
#: Words of a slot at most, and slots that all words fill at least.
SLOT_WORDS = 256
LEAST_SLOTS = 4096
#: Rows of a running sum within one task.
RUN_ROWS = 1000


def source_targets(sizes: DataFrame) -> DataFrame:
    """Targets by source for ``sizes`` (source, source_size): words each gives to a mix as large as all of them.

    Shares follow WEIGHTS. A target stops at MOST_PASSES times its source's size,
    and the others share the excess by weight: with the sources in order of the
    level at which they fill up, one pass finds those that do. Sources are in
    order of code point, null last. One row per source, so single tasks do.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), F.pmod(F.row_number().over(named) - 1, F.lit(len(WEIGHTS))) + 1)
    weighed = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * MOST_PASSES)
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    levelled = weighed.withColumn("level", left / F.sum("weight").over(after))
    full = F.col("most") <= F.col("level") * F.col("weight")
    level = F.max(F.when(~full, F.col("level"))).over(everything)
    target = F.when(full, F.col("most").cast("double")).otherwise(level * F.col("weight"))
    return levelled.withColumn("target", target).select("source", "source_size", "target")


def word_count(text: Column) -> Column:
    """Runs of characters other than white space, each shortened to one character and counted without being kept."""
    begun = F.ltrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.length(F.regexp_replace(begun, rf"[^{SPACE}]+[{SPACE}]*", "w"))


def running_start(rows: DataFrame, by: list[str], bucket: str, order: list, size: str) -> DataFrame:
    """``start``: the sum of ``size`` over the rows before, by ``by``, in order of bucket and ``order``.

    Sums of buckets are run through first, so that no task holds all rows of a group.
    """
    keys = [*by, bucket]
    buckets = rows.groupBy(*keys).agg(F.sum(size).alias("in_bucket"))
    earlier = Window.partitionBy(*by).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    ahead = buckets.select(*(F.col(k).alias(f"at_{k}") for k in keys), F.coalesce(F.sum("in_bucket").over(earlier), F.lit(0)).alias("ahead"))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.withColumn("within", F.coalesce(F.sum(size).over(within), F.lit(0)))
    same = [F.col(k).eqNullSafe(F.col(f"at_{k}")) for k in keys]
    joined = summed.join(ahead, same)
    return joined.withColumn("start", F.col("ahead") + F.col("within")).drop("within", "ahead", *(f"at_{k}" for k in keys))


def slot_width(total: int) -> float:
    """Words of a slot in a mix of ``total`` words."""
    # A power of two, so that multiples of the width are exact.
    return max(total, 1) / (1 << max(math.ceil(math.log2(LEAST_SLOTS)), math.ceil(math.log2(max(total, 1) / SLOT_WORDS))))


def source_runs(targets: DataFrame, width: float) -> tuple[DataFrame, int]:
    """The run of numbers that each source is dealt: source, first and past, the one after its last; and the bits of a number.

    The last slot of a source may stay empty in part, so that none loses words to
    rounding, however small it is.
    """
    needed = targets.filter("target > 0").select("source", (F.floor(F.col("target") / width) + 1).alias("slots"))
    bits = max(1, (needed.agg(F.sum("slots")).first()[0] or 0).bit_length())
    upto = F.sum("slots").over(Window.orderBy(F.col("source").asc_nulls_last()))
    return needed.select("source", (upto - F.col("slots")).alias("first"), upto.alias("past")), bits


def nth_slot(bits: int) -> Column:
    """The ``nth`` smallest (from 0) of the numbers from ``first`` to before ``past`` with their ``bits`` bits reversed.

    A slot's bits are found from the highest on, a number's from the lowest: slots with a
    0 there come before those with a 1, and a division counts them. So no list of
    slots is needed, which would grow with the corpus.
    """
    step = "shiftleft(2L, k)"
    zeros = f"((past - 1 - s.low + {step}) div {step} - (first - 1 - s.low + {step}) div {step})"
    return F.expr(
        f"aggregate(sequence(0, {bits - 1}), named_struct('slot', 0L, 'low', 0L, 'ahead', nth), (s, k) -> CASE "
        f"WHEN s.ahead < {zeros} THEN named_struct('slot', 2 * s.slot, 'low', s.low, 'ahead', s.ahead) "
        f"ELSE named_struct('slot', 2 * s.slot + 1, 'low', s.low + shiftleft(1L, k), 'ahead', s.ahead - {zeros}) END, s -> s.slot)"
    )


def mix(docs: DataFrame, folder: str, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """What a mix of ``docs`` (doc_id, source, text) takes.

    Returns all documents (doc_id, text_hash, size in words, source, source_size,
    target, start: where it lies among its source's words) and the pieces taken
    (source, start, slot, first_word, words), both with the columns ``keep`` of
    ``docs``. A text without words gives none.
    """
    words = F.coalesce(word_count(F.col("text")), F.lit(0)).cast("long")
    sized = materialize(docs.select(*keep, "doc_id", "source", F.xxhash64("text").alias("text_hash"), words.alias("size")), f"{folder}/sizes")
    targets = materialize(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), f"{folder}/targets")
    count, total = sized.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()

    shuffled = sized.withColumn("draw", F.xxhash64("doc_id", "text_hash")).withColumn("bucket", F.pmod("draw", F.lit(max(1, count // RUN_ROWS))))
    laid = running_start(shuffled, ["source"], "bucket", ["draw", "size"], "size").drop("bucket", "draw")
    known = targets.withColumnRenamed("source", "of")
    placed = materialize(laid.join(known, F.col("source").eqNullSafe(F.col("of"))).drop("of"), f"{folder}/placed")

    width = slot_width(total)
    runs, bits = source_runs(targets, width)
    # A block's words run from one whole multiple of the width to the next, and stop at the source's target.
    edge = lambda n: F.floor(n * width).cast("long")
    again = placed.filter("size > 0").withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(MOST_PASSES - 1))))
    opened = again.withColumn("from", F.col("start") + F.col("pass") * F.col("source_size")).withColumn("to", F.least(F.col("from") + F.col("size"), F.floor("target")))
    blocks = opened.filter("to > from").withColumn(
        "nth", F.explode(F.sequence(F.greatest(F.floor(F.col("from") / width) - 1, F.lit(0)), F.floor(F.col("to") / width) + 1))
    )
    cut = blocks.withColumn("low", F.greatest("from", edge(F.col("nth")))).withColumn("high", F.least("to", edge(F.col("nth") + 1))).filter("high > low")
    pieces = cut.join(runs.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).withColumn("slot", nth_slot(bits))
    return placed, pieces.select(*keep, "doc_id", "text_hash", "source", "start", "slot", (F.col("low") - F.col("from")).alias("first_word"), (F.col("high") - F.col("low")).alias("words"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as often as the mix begins them, up to MOST_PASSES times or not at all, in order of the slots they begin in."""
    folder = run_dir(docs.sparkSession, "source-mixing")
    # Numbers given by the write tell rows apart that repeat a document, so each has slots of its own.
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"))
    numbered.write.option("compression", "zstd").parquet(f"{folder}/rows")
    rows = docs.sparkSession.read.schema(numbered.schema).parquet(f"{folder}/rows")
    _, pieces = mix(rows.select("row", "doc.doc_id", "doc.source", "doc.text"), folder, keep=("row",))
    begun = pieces.filter("first_word = 0").select("row", "slot", "start")
    return rows.join(begun, "row").orderBy("slot", "start").select("doc.*")


def document_shares(spark: SparkSession, root: str) -> DataFrame:
    """Size of every document, size and target of its source, and the words that the mix takes of it."""
    placed, pieces = mix(table(spark, root, "documents"), run_dir(spark, "source-mixing"))
    taken = pieces.groupBy(F.col("source").alias("of"), F.col("start").alias("at")).agg(F.sum("words").alias("taken"))
    # Documents without words share their start with the next one, but take nothing.
    joined = placed.join(taken, F.col("source").eqNullSafe(F.col("of")) & (F.col("start") == F.col("at")) & (F.col("size") > 0), "left")
    return joined.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
