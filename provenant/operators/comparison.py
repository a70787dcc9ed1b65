"""What one set of edges has and another hasn't."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provenant.operators.edges import NET_CONNECT, PROCESS_FORK

BEHAVIOUR = ["capture", "proc_name", "content", "direction", "target", "dip", "dport"]


def edge_differences(first: DataFrame, second: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct values of ``columns`` that the two hold a different number of times, as n_first and n_second.

    Nulls are equal to each other. Both sides are counted in one aggregate, so equal
    edges meet after they have been added up, however often they repeat.
    """
    both = first.select(*columns, F.lit(1).alias("a"), F.lit(0).alias("b")).unionByName(
        second.select(*columns, F.lit(0).alias("a"), F.lit(1).alias("b"))
    )
    counted = both.groupBy(*columns).agg(F.sum("a").alias("n_first"), F.sum("b").alias("n_second"))
    return counted.filter("n_first != n_second")


def new_behaviour(sets: DataFrame) -> DataFrame:
    """What processes do in the test edges of ``sets`` and never in the train edges.

    A behaviour is a process name, a kind of edge and its target: a child's name, a
    file's path, or a peer and its port. ``new_process`` tells that the name acts in no
    train edge of its capture.
    """
    content = F.col("content")
    net, test = content == NET_CONNECT, F.col("split") == "test"
    target = F.when(content == PROCESS_FORK, F.col("child_name")).when(~net, F.col("file_path"))
    acts = sets.select(
        "capture", "proc_name", "content", "direction", target.alias("target"),
        F.when(net, F.col("dip")).alias("dip"), F.when(net, F.col("dport")).alias("dport"), "seq", test.alias("test"),
    )
    counted = acts.groupBy(*BEHAVIOUR).agg(
        F.count_if("test").alias("n"), F.min(F.when(F.col("test"), F.col("seq"))).alias("first_seq"), F.count_if(~F.col("test")).alias("trained")
    )
    seen = acts.filter("not test").select(F.col("capture").alias("c"), F.col("proc_name").alias("p"), F.lit(True).alias("seen")).distinct()
    new = counted.filter("n > 0 and trained = 0").join(
        seen, F.col("capture").eqNullSafe(F.col("c")) & F.col("proc_name").eqNullSafe(F.col("p")), "left"
    )
    return new.select(*BEHAVIOUR, "n", "first_seq", F.col("seen").isNull().alias("new_process"))
