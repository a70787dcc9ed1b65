"""Jobs over CDM captures (trace, cadets, theia, fivedirections).

Each public function takes ``(spark, root)``, ``root`` being the folder with
``capture_files`` and ``cdm_lines``. The JSON is parsed once per job: the
decoded, classified and judged records are written to the shared work folder
and read back, so every branch (histories, lookups, edges, rejects) scans a
narrow Parquet table instead of re-parsing text, and a lost executor
recomputes from that table rather than from the raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provenant.functions.keys import name_uuid_keys, uuid_low64
from provenant.operators import cdm, cdm_rules, influence, packs, summaries
from provenant.operators.asof import AFTER_OWN_LINE, asof_lookup, any_version
from provenant.operators.cdm import CDM_DIALECTS_ORDER, FIVEDIRECTIONS, THEIA
from provenant.operators.edges import (
    DROP,
    ERROR,
    FILE_READ,
    FILE_WRITE,
    NET_CONNECT,
    PROCESS_FORK,
    PROCESS_LOAD,
    REJECT_COLUMNS,
)
from provenant.runtime import materialize, run_dir
from provenant.sources.lines import dealt_out, dialect_lines

SCOPE = cdm_rules.SCOPE

EDGE_HEAD = ["line_id", "capture", "seq", "sub", "host_id", "content", "ts", "proc_pid", "proc_ts", "proc_name", "proc_cmdline"]
FILE_EDGE = EDGE_HEAD + ["file_id", "file_path"]
NET_EDGE = EDGE_HEAD + ["sip", "dip", "sport", "dport", "direction"]
CDM_EDGE = [
    "line_id", "capture", "dialect", "file_idx", "seq", "sub", "host_id", "content", "ts", "src_ts",
    "proc_pid", "proc_ts", "proc_name", "proc_cmdline", "child_pid", "child_ts", "child_name", "child_cmdline",
    "file_id", "file_path", "sip", "dip", "sport", "dport", "direction",
]

WHOLE_EDGE = [*(c for c in CDM_EDGE if c not in ("file_idx", "src_ts")), "src_ts"]


def plain_records(spark: SparkSession, root: str, dialects: tuple[str, ...] = CDM_DIALECTS_ORDER) -> DataFrame:
    """Decoded and classified CDM records, for jobs that read them in one pass."""
    return cdm.classify(cdm.decode_records(dealt_out(dialect_lines(spark, root, dialects))))


def stored_events(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """``columns`` of the Event records, filtered after they are stored: a filter on decoded fields would decode them again for itself."""
    found = plain_records(spark, root).select("variant", *columns)
    return _events(materialize(found, f"{run_dir(spark, 'cdm_events')}/records")).select(*columns)


def records(spark: SparkSession, root: str, dialects: tuple[str, ...] = CDM_DIALECTS_ORDER) -> DataFrame:
    """Decoded, classified and judged CDM records, written once and read back."""
    judged = cdm_rules.line_faults(_of_one_dialect(plain_records(spark, root, dialects), dialects))
    return _of_one_dialect(materialize(judged, f"{run_dir(spark, 'cdm_records')}/records"), dialects)


def _of_one_dialect(recs: DataFrame, dialects: tuple[str, ...]) -> DataFrame:
    """``recs`` with a lone dialect as a constant, from which Catalyst sees that the branches of the others are empty."""
    return recs.withColumn("dialect", F.lit(dialects[0])) if len(dialects) == 1 else recs


def _events(recs: DataFrame) -> DataFrame:
    return recs.filter(F.col("variant") == cdm.EVENT)


def _stage(run: str, dialects: tuple[str, ...] = CDM_DIALECTS_ORDER) -> cdm_rules.Stage:
    """Store each intermediate frame under ``run`` and continue from the stored copy."""

    def keep(df: DataFrame, name: str) -> DataFrame:
        return _of_one_dialect(materialize(df, f"{run}/{name}"), dialects)

    return keep


def _resolve(
    spark: SparkSession, root: str, dialects: tuple[str, ...], whole_capture: bool = False
) -> tuple[DataFrame, DataFrame]:
    """``(judged, edges)`` of the given dialects, each written once to the work folder.

    Sockets, files, parents and names are known within their part file. With
    ``whole_capture`` they stay known in all later parts: the capture is then
    read as one long part, so ``file_idx`` is 0 in both results.

    The lookups run in three stored steps (first lookups, name history and
    name lookups, edges), so no plan carries more than one as-of pipeline
    and a lost executor restarts from the last stored step.
    """
    run = run_dir(spark, "cdm_resolve")
    recs = records(spark, root, dialects)
    if whole_capture:
        recs = recs.withColumn("file_idx", F.lit(0))
    judged, edges = cdm_rules.resolve(recs, _stage(run, dialects))
    return materialize(judged, f"{run}/judged"), materialize(edges, f"{run}/edges")


# --- typed records ----------------------------------------------------------------

ORDER5 = ["line_id", "capture", "dialect", "file_idx", "seq"]


def cdm_event_records(spark: SparkSession, root: str) -> DataFrame:
    return _events(plain_records(spark, root)).select(
        *ORDER5, "event_type", "host_uuid", "ts", "subject_uuid", "object_uuid", "object_path", "exec",
        F.coalesce(F.col("has_path_wrapper"), F.lit(False)).alias("has_path_wrapper"),
        F.coalesce(F.col("has_map"), F.lit(False)).alias("has_map"),
    )


def cdm_subject_records(spark: SparkSession, root: str) -> DataFrame:
    return plain_records(spark, root).filter(F.col("variant") == cdm.SUBJECT).select(
        *ORDER5, "uuid", "parent_uuid", "path", F.coalesce(F.col("has_map"), F.lit(False)).alias("has_map")
    )


def cdm_netflow_records(spark: SparkSession, root: str) -> DataFrame:
    return plain_records(spark, root).filter(F.col("variant") == cdm.NETFLOW).select(
        *ORDER5, "uuid", "local_address", "local_port", "remote_address", "remote_port"
    )


def cdm_fileobject_records(spark: SparkSession, root: str) -> DataFrame:
    return plain_records(spark, root).filter(F.col("variant") == cdm.FILEOBJECT).select(
        *ORDER5, "uuid", "filename", F.coalesce(F.col("has_map"), F.lit(False)).alias("has_map")
    )


def classify_cdm_events(spark: SparkSession, root: str) -> DataFrame:
    events = stored_events(spark, root, "line_id", "capture", "dialect", "seq", "event_type", "content", "direction")
    return events.filter(F.col("content").isNotNull())


def cdm_variant_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per part file by datum variant and event type, in one pass over the lines."""
    lines = dialect_lines(spark, root, CDM_DIALECTS_ORDER).withColumn("single", cdm.datum_variant(F.col("line")))
    recs = cdm.decode_records(lines, keep=("single",))
    variant = (
        F.when(~F.col("is_object"), F.lit("undecodable"))
        .when(F.col("single").isNotNull(), F.col("single"))
        .otherwise(F.lit("other"))
    )
    event_type = F.when(F.col("single") == cdm.EVENT, F.col("event_type"))
    return recs.groupBy("capture", "file_idx", variant.alias("variant"), event_type.alias("event_type")).agg(
        F.count(F.lit(1)).alias("n")
    )


# --- keys ------------------------------------------------------------------------------


def cdm_host_keys(spark: SparkSession, root: str) -> DataFrame:
    hosts = _events(plain_records(spark, root)).filter(F.col("host_uuid").isNotNull()).select("host_uuid").distinct()
    return hosts.select("host_uuid", uuid_low64("host_uuid").alias("host_id"))


def cdm_entity_keys(spark: SparkSession, root: str) -> DataFrame:
    own = F.when(F.col("variant") == cdm.SUBJECT, F.col("uuid"))
    found = plain_records(spark, root).select(F.explode(F.array("subject_uuid", "object_uuid", own)).alias("uuid"))
    uuids = found.filter(F.col("uuid").isNotNull()).distinct()
    k = name_uuid_keys("uuid")
    return uuids.select("uuid", k["low32"].alias("proc_pid"), k["msb"].alias("proc_ts"), k["msb"].alias("file_id"))


# --- histories ---------------------------------------------------------------------------


def cdm_flow_history(spark: SparkSession, root: str) -> DataFrame:
    return cdm_rules.flow_history(records(spark, root))


def cdm_parent_history(spark: SparkSession, root: str) -> DataFrame:
    return cdm_rules.parent_history(records(spark, root))


def theia_file_history(spark: SparkSession, root: str) -> DataFrame:
    return cdm_rules.file_history(records(spark, root, (THEIA,))).select(*SCOPE, "seq", "uuid", "name")


def cdm_name_history(spark: SparkSession, root: str) -> DataFrame:
    """Process-name versions of every CDM dialect, with the dialect."""
    recs = records(spark, root)
    parts = cdm_rules.name_inputs(recs, _stage(run_dir(spark, "cdm_names")))
    return cdm_rules.name_history(recs, *parts).join(
        recs.select("capture", "dialect").distinct(), "capture"
    ).select("capture", "dialect", "file_idx", "seq", "uuid", "name")


# --- lookups ----------------------------------------------------------------------------------


def resolve_net_flows(spark: SparkSession, root: str) -> DataFrame:
    recs = records(spark, root)
    nets = recs.filter((F.col("content") == NET_CONNECT) & F.col("object_uuid").isNotNull()).select(
        "line_id", "capture", "file_idx", "seq", "object_uuid", "direction"
    )
    flows = cdm_rules.flow_history(recs).withColumnRenamed("uuid", "object_uuid")
    hit = asof_lookup(nets, flows, SCOPE + ["object_uuid"], ["sip", "dip", "sport", "dport"], prefix="n_")
    return hit.filter("n_found").select(
        "line_id", "capture", "seq", "object_uuid", "direction", F.col("n_seq").alias("flow_seq"),
        F.col("n_sip").alias("sip"), F.col("n_dip").alias("dip"),
        F.col("n_sport").alias("sport"), F.col("n_dport").alias("dport"),
    )


def _theia_file_events(recs: DataFrame) -> DataFrame:
    return recs.filter(
        (F.col("dialect") == THEIA)
        & F.col("content").isin(PROCESS_LOAD, FILE_READ, FILE_WRITE)
        & F.col("object_uuid").isNotNull()
    ).select("line_id", "capture", "file_idx", "seq", "object_uuid", "content")


def theia_resolve_file_paths(spark: SparkSession, root: str) -> DataFrame:
    recs = records(spark, root, (THEIA,))
    files = cdm_rules.file_history(recs).withColumnRenamed("uuid", "object_uuid")
    hit = asof_lookup(_theia_file_events(recs), files, SCOPE + ["object_uuid"], ["name"], prefix="f_")
    return hit.filter("f_found").select(
        "line_id", "seq", "object_uuid", "content", F.col("f_seq").alias("file_seq"), F.col("f_name").alias("path")
    )


def resolve_exec_parents(spark: SparkSession, root: str) -> DataFrame:
    recs = records(spark, root)
    loads = recs.filter(F.col("content") == PROCESS_LOAD).select(
        "line_id", "capture", "dialect", "file_idx", "seq", "subject_uuid"
    )
    parents = cdm_rules.parent_history(recs).withColumnRenamed("child_uuid", "subject_uuid")
    hit = asof_lookup(loads, parents, SCOPE + ["subject_uuid"], ["parent_uuid"], prefix="p_")
    return hit.select(
        "line_id", "capture", "dialect", "seq", "subject_uuid",
        F.col("p_parent_uuid").alias("parent_uuid"), F.col("p_seq").alias("parent_seq"),
    )


def fivedirections_actor_names(spark: SparkSession, root: str) -> DataFrame:
    recs = records(spark, root, (FIVEDIRECTIONS,))
    writes = cdm_rules.five_names(recs)
    probes = recs.filter(F.col("content").isin(FILE_READ, FILE_WRITE, NET_CONNECT)).select(
        "line_id", "capture", "file_idx", "seq", "subject_uuid"
    )
    hit = asof_lookup(probes, writes.withColumnRenamed("uuid", "subject_uuid"), SCOPE + ["subject_uuid"], ["name"], prefix="m_")
    return hit.select("line_id", "seq", "subject_uuid", F.coalesce(F.col("m_name"), F.lit(cdm_rules.UNKNOWN)).alias("actor_name"))


def _unresolved(probes: DataFrame, versions: DataFrame) -> DataFrame:
    """Probes with no earlier version in their file, and where their key shows up instead.

    ``declared_later``: a version of the key exists in the probe's own file
    (so after it). ``declared_elsewhere``: one exists in another file of the
    capture. Versions are first reduced to one row per key (per file, then
    per capture), so a busy socket or file costs one row, not its history.
    """
    hit = asof_lookup(probes, versions, SCOPE + ["object_uuid"], [], prefix="x_").filter(~F.col("x_found"))
    later = any_version(hit, versions, SCOPE + ["object_uuid"], SCOPE + ["object_uuid"], "declared_later")
    spread = versions.groupBy("capture", "object_uuid").agg(
        F.min("file_idx").alias("lo_idx"), F.max("file_idx").alias("hi_idx")
    )
    joined = later.join(spread, ["capture", "object_uuid"], "left")
    elsewhere = F.coalesce((F.col("lo_idx") != F.col("file_idx")) | (F.col("hi_idx") != F.col("file_idx")), F.lit(False))
    return joined.withColumn("declared_elsewhere", elsewhere).drop("lo_idx", "hi_idx")


def unresolved_flow_events(spark: SparkSession, root: str) -> DataFrame:
    recs = records(spark, root)
    nets = recs.filter((F.col("content") == NET_CONNECT) & F.col("object_uuid").isNotNull()).select(
        "line_id", "capture", "dialect", "file_idx", "seq", "object_uuid"
    )
    flows = cdm_rules.flow_history(recs).withColumnRenamed("uuid", "object_uuid").select(*SCOPE, "seq", "object_uuid")
    return _unresolved(nets, flows).select(
        "line_id", "capture", "dialect", "file_idx", "seq", "object_uuid", "declared_later", "declared_elsewhere"
    )


def theia_unresolved_file_events(spark: SparkSession, root: str) -> DataFrame:
    recs = records(spark, root, (THEIA,))
    files = cdm_rules.file_history(recs).withColumnRenamed("uuid", "object_uuid").select(*SCOPE, "seq", "object_uuid")
    return _unresolved(_theia_file_events(recs), files).select(
        "line_id", "file_idx", "seq", "content", "object_uuid", "declared_later", "declared_elsewhere"
    )


# --- edges ------------------------------------------------------------------------------------------


def cdm_edges(spark: SparkSession, root: str, dialects: tuple[str, ...] = CDM_DIALECTS_ORDER) -> DataFrame:
    return _resolve(spark, root, dialects)[1]


def normalize_cdm_edges(spark: SparkSession, root: str) -> DataFrame:
    """The edges of every CDM capture; the rejects are written beside them."""
    judged, edges = _resolve(spark, root, CDM_DIALECTS_ORDER)
    materialize(rejects_of(judged), f"{run_dir(spark, 'normalize_cdm')}/rejects")
    return edges.select(*WHOLE_EDGE)


def cdm_train_test_sets(spark: SparkSession, root: str, cutoff: int = summaries.DEFAULT_CUTOFF) -> DataFrame:
    """Edges of every CDM capture, written by ``split``: train before the cutoff, test from it on.

    The time is the record's own. An edge without one is for training. Entities
    declared in one part file are known in all later ones.
    """
    _judged, edges = _resolve(spark, root, CDM_DIALECTS_ORDER, whole_capture=True)
    labelled = summaries.split_by_time(edges.select(*WHOLE_EDGE), cutoff, on="src_ts")
    return materialize(labelled, f"{run_dir(spark, 'cdm_sets')}/edges", partition_by=["split"])


def trace_back_execution(spark: SparkSession, root: str, alerts: DataFrame | None = None) -> DataFrame:
    """What could have influenced an alerting program execution, per capture.

    ``alerts`` has one ``(capture, seq)`` per execute to trace back from; by
    default the last one of each capture.
    """
    edges = cdm_edges(spark, root)
    return influence.trace_back(edges, run_dir(spark, "trace_back"), alerts)


def cdm_fork_edges(spark: SparkSession, root: str) -> DataFrame:
    recs = records(spark, root, ("trace", "cadets"))
    forks = recs.filter((F.col("content") == PROCESS_FORK) & (F.col("stage") == cdm_rules.PENDING))
    return cdm_rules.fork_edges(forks).select(
        "line_id", "capture", "seq", "sub", "host_id", "content", "ts", "proc_pid", "proc_ts", "proc_name",
        "proc_cmdline", "src_ts", "child_pid", "child_ts", "child_name", "child_cmdline",
    )


def cdm_exec_edges(spark: SparkSession, root: str) -> DataFrame:
    recs = records(spark, root)
    inputs = cdm_rules.name_inputs(recs, _stage(run_dir(spark, "cdm_executes")))
    return cdm_rules.executes(recs, inputs).select(*CDM_EDGE)


def trace_cadets_file_edges(spark: SparkSession, root: str) -> DataFrame:
    """Reads and writes carry their process name and path, so no entity is looked up."""
    recs = records(spark, root, ("trace", "cadets"))
    rw = recs.filter((F.col("stage") == cdm_rules.PENDING) & F.col("content").isin(FILE_READ, FILE_WRITE))
    unnamed = {c: F.lit(None).cast("string") for c in ("f_name", "looked_name")}
    return cdm_rules.file_edges(rw.withColumns(unnamed)).select(*FILE_EDGE)


def trace_cadets_net_edges(spark: SparkSession, root: str) -> DataFrame:
    """Network events carry their process name; only the socket is looked up."""
    nets = cdm_rules.with_sockets(records(spark, root, ("trace", "cadets"))).filter("n_found")
    return cdm_rules.net_edges(nets.withColumn("looked_name", F.lit(None).cast("string"))).select(*NET_EDGE)


def fivedirections_file_edges(spark: SparkSession, root: str) -> DataFrame:
    e = cdm_edges(spark, root, (FIVEDIRECTIONS,))
    return e.filter(F.col("content").isin(FILE_READ, FILE_WRITE)).select(*FILE_EDGE)


def fivedirections_net_edges(spark: SparkSession, root: str) -> DataFrame:
    e = cdm_edges(spark, root, (FIVEDIRECTIONS,))
    return e.filter(F.col("content") == NET_CONNECT).select(*NET_EDGE)


def theia_read_write_net_edges(spark: SparkSession, root: str) -> DataFrame:
    e = cdm_edges(spark, root, (THEIA,))
    return e.filter(F.col("content").isin(FILE_READ, FILE_WRITE, NET_CONNECT)).select(*CDM_EDGE)


# --- rejects -----------------------------------------------------------------------------------------


def rejects_of(judged: DataFrame) -> DataFrame:
    """The judged lines that a producer would skip (drop) or stop on (error), with their text."""
    return judged.filter(F.col("outcome").isin(DROP, ERROR)).withColumnRenamed("outcome", "severity").select(*REJECT_COLUMNS)


def cdm_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Lines each CDM dialect would skip or stop on.

    That depends on the records and on the first lookups alone; no edge is built.
    """
    recs = records(spark, root)
    judged = cdm_rules.judge(recs, *cdm_rules.checked_events(recs))
    return materialize(rejects_of(judged), f"{run_dir(spark, 'cdm_rejects')}/rejects")


def cdm_run_stats(spark: SparkSession, root: str) -> DataFrame:
    """Running line, edge and batch counters at the end of each CDM part file."""
    _judged, edges = _resolve(spark, root, CDM_DIALECTS_ORDER)
    return packs.run_stats(dialect_lines(spark, root, CDM_DIALECTS_ORDER), edges)


def cdm_progress_counters(spark: SparkSession, root: str, every: int = packs.PROGRESS_EVERY) -> DataFrame:
    """The counters a CDM replay prints every ``every`` lines, before that line is parsed."""
    _judged, edges = _resolve(spark, root, CDM_DIALECTS_ORDER)
    return packs.progress(dialect_lines(spark, root, CDM_DIALECTS_ORDER), edges, every)
