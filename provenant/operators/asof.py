"""Backward as-of lookup on log order, safe under hot keys.

Each probe takes the latest version with the same key and a smaller position
(``seq``); versions at the probe's own ``seq`` count only when the probe is
ranked after them (``probe_phase`` 2) rather than before (0). A plain
equi-join is wrong here: it would see later and replaced versions.

A single window over ``(key)`` would put every row of a busy process or
socket into one task. Instead rows are cut into ``seq`` buckets of at most
``bucket_lines`` lines, so no window partition holds more than that many rows
of one key:

1. the last version of each ``(key, bucket)`` (a map-side combined
   aggregate over versions only);
2. for each bucket that has probes, the last of those from earlier buckets,
   found by a window over that reduced table;
3. that carried-in version is placed ahead of the bucket's own rows, and a
   running ``last`` over ``(key, bucket)`` gives each probe its version.

Versions are wrapped in a struct so that a version whose values are null
still replaces an older one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from provenant.functions.parse import floor_div

BUCKET_CONF = "provenant.asof.bucketLines"
DEFAULT_BUCKET_LINES = 1 << 20

BEFORE_OWN_LINE = 0
AFTER_OWN_LINE = 2
_VERSION_PHASE = 1


def _bucket_lines(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BUCKET_CONF, str(DEFAULT_BUCKET_LINES)))


def asof_lookup(
    probes: DataFrame,
    versions: DataFrame,
    keys: list[str],
    values: list[str],
    probe_key: list[str] | None = None,
    probe_phase: int | Column = BEFORE_OWN_LINE,
    prefix: str = "v_",
) -> DataFrame:
    """Every probe row with the version in force at its ``seq``.

    ``versions`` holds ``keys``, ``seq`` and ``values``; ``probes`` holds
    ``probe_key`` (named like ``keys`` by default) and ``seq``. Adds
    ``{prefix}found``, ``{prefix}seq`` and ``{prefix}<value>`` columns; a
    probe with no earlier version gets ``found`` false and nulls. Probes
    with a null key never match. ``probe_phase`` may be a column, to set
    same-line visibility per probe.
    """
    probe_key = probe_key or keys
    b = _bucket_lines(probes)
    pcols = probes.columns
    k = [f"__k{i}" for i in range(len(keys))]

    vb = floor_div(F.col("seq"), b).alias("__b")
    v = versions.select(
        *[F.col(c).alias(a) for c, a in zip(keys, k)],
        F.col("seq").alias("__seq"),
        F.lit(_VERSION_PHASE).alias("__ph"),
        F.struct(F.col("seq").alias("seq"), *[F.col(c) for c in values]).alias("__v"),
        vb,
    )
    p = probes.select(
        *[F.col(c).alias(a) for c, a in zip(probe_key, k)],
        F.col("seq").alias("__seq"),
        (probe_phase if isinstance(probe_phase, Column) else F.lit(probe_phase)).alias("__ph"),
        F.struct(*[F.col(c) for c in pcols]).alias("__p"),
        vb,
    )

    # 1-2: the version carried into each probed bucket from earlier buckets.
    last_per_bucket = v.groupBy(*k, "__b").agg(F.max_by("__v", F.col("__seq")).alias("__v"))
    vtype = last_per_bucket.schema["__v"].dataType
    ptype = p.schema["__p"].dataType
    keyed = F.lit(True)
    for c in k:
        keyed = keyed & F.col(c).isNotNull()
    probed = p.filter(keyed).select(*k, "__b").distinct()
    reduced = last_per_bucket.select(*k, "__b", "__v", F.lit(1).alias("__o")).unionByName(
        probed.select(*k, "__b", F.lit(None).cast(vtype).alias("__v"), F.lit(0).alias("__o"))
    )
    upto = Window.partitionBy(*k).orderBy("__b", "__o").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = (
        reduced.select(*k, "__b", "__o", F.last("__v", ignorenulls=True).over(upto).alias("__cv"))
        .filter((F.col("__o") == 0) & F.col("__cv").isNotNull())
        .select(
            *k, "__b", F.lit(-1).cast("bigint").alias("__seq"), F.lit(-1).alias("__ph"), F.col("__cv").alias("__v"),
            F.lit(None).cast(ptype).alias("__p"),
        )
    )

    # 3: running last version inside each (key, bucket).
    cols = [*k, "__seq", "__ph", "__v", "__p", "__b"]
    rows = (
        v.select(*k, "__seq", "__ph", "__v", F.lit(None).cast(ptype).alias("__p"), "__b")
        .unionByName(carried.select(*cols))
        .unionByName(p.select(*k, "__seq", "__ph", F.lit(None).cast(vtype).alias("__v"), "__p", "__b"))
    )
    w = Window.partitionBy(*k, "__b").orderBy("__seq", "__ph").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hit = F.when(keyed, F.last("__v", ignorenulls=True).over(w)).alias("__hit")
    out = rows.select("__p", hit).filter(F.col("__p").isNotNull())
    return out.select(
        *[F.col("__p")[c].alias(c) for c in pcols],
        F.col("__hit").isNotNull().alias(f"{prefix}found"),
        F.col("__hit.seq").alias(f"{prefix}seq"),
        *[F.col("__hit")[c].alias(f"{prefix}{c}") for c in values],
    )


def any_version(probes: DataFrame, versions: DataFrame, keys: list[str], probe_key: list[str], name: str) -> DataFrame:
    """Add boolean ``name``: whether any version with the probe's key exists.

    The version side is reduced to distinct keys (map-side) before the join.
    """
    distinct = versions.select(*[F.col(c).alias(f"__d{i}") for i, c in enumerate(keys)]).distinct().withColumn(
        name, F.lit(True)
    )
    cond = [probes[pk] == distinct[f"__d{i}"] for i, pk in enumerate(probe_key)]
    joined = probes.join(distinct, cond, "left")
    return joined.select(*probes.columns, F.coalesce(F.col(name), F.lit(False)).alias(name))
