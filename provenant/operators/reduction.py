"""A smaller provenance graph with the same influences.

An edge that repeats an earlier one adds nothing when its source has learnt nothing
in between: whatever could flow along it could already flow along the earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provenant.operators.asof import AFTER_OWN_LINE, asof_lookup
from provenant.operators.influence import influences
from provenant.runtime import materialize

REPEAT = ["capture", "content", "source", "target"]
EDGE = ["line_id", "sub"]


def reduce_edges(edges: DataFrame, folder: str) -> DataFrame:
    """The edges that tracing back needs, with ``n_edges``, the number each stands for, and their ``last_seq``.

    An edge goes if an earlier one has the same kind, source and target, and none
    has led into the source since the latest of these. Both are as-of lookups on
    ``seq``, so a busy vertex is spread over many tasks. Steps are written under
    ``folder``.
    """
    steps = materialize(influences(edges, (*EDGE, "content")), f"{folder}/influences")
    repeats = asof_lookup(steps, steps.select(*REPEAT, "seq"), REPEAT, [], prefix="repeat_")
    into = steps.select("capture", F.col("target").alias("source"), "seq")
    known = asof_lookup(repeats, into, ["capture", "source"], [], probe_phase=AFTER_OWN_LINE, prefix="into_")
    unchanged = F.col("repeat_found") & (F.coalesce("into_seq", F.lit(-1)) <= F.col("repeat_seq"))
    judged = materialize(known.select(*EDGE, "seq", *REPEAT, unchanged.alias("merged")), f"{folder}/judged")
    kept = judged.filter("not merged")
    merged = asof_lookup(judged.filter("merged"), kept.select(*REPEAT, "seq", *EDGE), REPEAT, EDGE, prefix="kept_")
    added = merged.groupBy(*(F.col(f"kept_{c}").alias(c) for c in EDGE)).agg(F.count(F.lit(1)).alias("more"), F.max("seq").alias("last"))
    counted = kept.select(*EDGE, "seq").join(added, EDGE, "left").select(
        *EDGE, (F.coalesce("more", F.lit(0)) + 1).alias("n_edges"), F.coalesce("last", "seq").alias("last_seq")
    )
    return materialize(edges.join(counted, EDGE), f"{folder}/edges")
