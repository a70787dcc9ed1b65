"""Normalisation of CDM captures into provenance edges, all four dialects in one plan.

Entity state (which socket a flow UUID names, a process's parent and name, a
file's name) is kept per part file and changes as the file is read. Here each
kind of state is a history table of versions ``(capture, file_idx, uuid,
seq, value)`` built from the records, and every lookup is a backward as-of
join on ``seq`` (see :mod:`provenant.operators.asof`). Name writes depend on
parent and file lookups but never on other names, so the plan has a fixed
depth: flows, parents and files first; then names; then the name lookups.

Outcomes per line: ``edge``; ``drop`` (the producer skips the line);
``error`` (the producer would stop; here the line is quarantined and writes
no state); ``state`` (an entity record, or a fivedirections fork, that only
updates state); ``unmapped`` (a record type no rule reads).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provenant.functions.keys import name_uuid_keys, uuid_low64
from provenant.functions.parse import address_usable, ipv4_struct
from provenant.operators.asof import AFTER_OWN_LINE, BEFORE_OWN_LINE, asof_lookup
from provenant.operators.cdm import (
    CADETS,
    EVENT,
    FILEOBJECT,
    FIVEDIRECTIONS,
    NETFLOW,
    SUBJECT,
    THEIA,
    TRACE,
)
from provenant.operators.edges import (
    DROP,
    EDGE,
    ERROR,
    FILE_READ,
    FILE_WRITE,
    NET_CONNECT,
    PROCESS_FORK,
    PROCESS_LOAD,
    UNMAPPED,
    first_fault,
    uniform,
)

# Called on each intermediate frame with a short name; returns the frame to use from then on.
Stage = Callable[[DataFrame, str], DataFrame]

STATE = "state"
PENDING = "pending"
UNKNOWN = "unknown"
SCOPE = ["capture", "file_idx"]
NO_PROPERTIES = "missing properties.map"

def _dialect_is(*names: str) -> Column:
    return F.col("dialect").isin(*names)


def _missing(name: str) -> Column:
    return F.col(name).isNull()


def _flag(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(False))


def _address_state(name: str) -> tuple[Column, Column]:
    """``(unusable, malformed)`` of the address in column ``name`` under the address rule."""
    usable = address_usable(name)
    return ~usable, usable & ipv4_struct(name).isNull()


def line_faults(recs: DataFrame) -> DataFrame:
    """Add ``fault`` (first line-local drop or error) and the pre-join ``stage``.

    ``stage`` is the outcome when no lookup is needed, else ``pending``.
    """
    v = F.col("variant")
    c = F.col("content")
    ev = (v == EVENT) & c.isNotNull()
    fork, load = ev & (c == PROCESS_FORK), ev & (c == PROCESS_LOAD)
    rw, net = ev & c.isin(FILE_READ, FILE_WRITE), ev & (c == NET_CONNECT)
    no_map = ~_flag("has_map")
    wrapper = _flag("has_path_wrapper")
    bare_wrapper = wrapper & _missing("object_path")
    nf, su, fo = v == NETFLOW, v == SUBJECT, v == FILEOBJECT
    l_unusable, l_bad = _address_state("local_address")
    r_unusable, r_bad = _address_state("remote_address")
    # References and ids are keys as they are written, whatever their form.
    uuid_missing = _missing("uuid")
    ts_missing = _missing("ts")

    checks = [
        (~F.col("is_object"), ERROR, "not a JSON object"),
        (~F.col("has_datum"), ERROR, "no datum object"),
        ((v == EVENT) & _missing("event_type"), ERROR, "missing event type"),
        (ev & _missing("subject_uuid"), ERROR, "missing subject"),
        (ev & _dialect_is(TRACE, CADETS) & _missing("object_uuid"), DROP, "missing predicateObject"),
        (ev & _missing("object_uuid"), ERROR, "missing predicateObject"),
        # forks
        (fork & _dialect_is(TRACE, CADETS) & no_map, ERROR, "missing properties.map"),
        (fork & _dialect_is(CADETS) & _missing("exec"), ERROR, "missing exec"),
        # executes (theia checks its time after the file lookup)
        (load & _dialect_is(CADETS, FIVEDIRECTIONS) & ~wrapper, ERROR, "missing predicateObjectPath"),
        (load & ~_dialect_is(THEIA) & ts_missing, ERROR, "missing timestampNanos"),
        (load & ~_dialect_is(THEIA) & bare_wrapper, ERROR, "predicateObjectPath without string"),
        # reads and writes
        (rw & _dialect_is(TRACE, CADETS) & no_map, ERROR, "missing properties.map"),
        (rw & _dialect_is(CADETS) & _missing("exec"), ERROR, "missing exec"),
        (rw & _dialect_is(FIVEDIRECTIONS) & ~wrapper, DROP, "missing predicateObjectPath"),
        (rw & _dialect_is(FIVEDIRECTIONS) & bare_wrapper, ERROR, "predicateObjectPath without string"),
        (rw & ts_missing, ERROR, "missing timestampNanos"),
        (rw & _dialect_is(TRACE, CADETS) & bare_wrapper, ERROR, "predicateObjectPath without string"),
        (rw & _dialect_is(CADETS) & ~wrapper, ERROR, "missing predicateObjectPath"),
        # network events
        (net & _dialect_is(TRACE, CADETS) & no_map, ERROR, "missing properties.map"),
        (net & _dialect_is(CADETS) & _missing("exec"), ERROR, "missing exec"),
        (net & ts_missing, ERROR, "missing timestampNanos"),
        # socket declarations
        (nf & l_bad, ERROR, "malformed local address"),
        (nf & ~_dialect_is(THEIA) & l_unusable, DROP, "unusable local address"),
        (nf & r_bad, ERROR, "malformed remote address"),
        (nf & r_unusable, DROP, "unusable remote address"),
        (nf & _dialect_is(THEIA) & l_unusable, ERROR, "unusable local address with a usable remote one"),
        (nf & (_missing("local_port") | _missing("remote_port")), ERROR, "missing flow port"),
        (nf & uuid_missing, ERROR, "missing uuid"),
        # process declarations
        (su & uuid_missing, ERROR, "missing uuid"),
        (su & _dialect_is(THEIA) & ~_flag("has_parent"), ERROR, "missing parentSubject"),
        (su & _flag("has_parent") & _missing("parent_uuid"), ERROR, "parentSubject without UUID"),
        (su & _dialect_is(THEIA) & no_map, ERROR, NO_PROPERTIES),
        # file declarations (theia only reads them)
        (fo & _dialect_is(THEIA) & no_map, ERROR, "missing baseObject.properties.map"),
        (fo & _dialect_is(THEIA) & uuid_missing, ERROR, "missing uuid"),
    ]
    fault = first_fault(checks)
    stage = (
        F.when(F.col("fault").isNotNull(), F.col("fault.severity"))
        .when((v == EVENT) & c.isNull(), F.lit(UNMAPPED))
        .when(fork & _dialect_is(FIVEDIRECTIONS), F.lit(STATE))
        .when(ev, F.lit(PENDING))
        .when(nf | su, F.lit(STATE))
        .when(fo & _dialect_is(THEIA), F.lit(STATE))
        .otherwise(F.lit(UNMAPPED))
    )
    judged = recs.withColumn("fault", fault).withColumn("stage", stage)
    # The text stays with the lines that are rejects or may become so by a lookup.
    by_lookup = (F.col("stage") == PENDING) & (net | ((rw | load) & _dialect_is(THEIA)))
    return judged.withColumn("line", F.when(F.col("stage").isin(DROP, ERROR) | by_lookup, F.col("line")))


# --- histories from records -------------------------------------------------


def flow_history(recs: DataFrame) -> DataFrame:
    return recs.filter((F.col("variant") == NETFLOW) & (F.col("stage") == STATE)).select(
        *SCOPE, "seq", "uuid",
        ipv4_struct("local_address").alias("sip"),
        ipv4_struct("remote_address").alias("dip"),
        F.col("local_port").alias("sport"),
        F.col("remote_port").alias("dport"),
    )


def parent_history(recs: DataFrame) -> DataFrame:
    # A theia Subject without properties has no name to write, but its parent counts.
    written = (F.col("stage") == STATE) | (F.col("fault.reason") == NO_PROPERTIES)
    subjects = recs.filter(
        (F.col("variant") == SUBJECT) & written & F.col("parent_uuid").isNotNull()
    ).select(*SCOPE, "seq", F.col("uuid").alias("child_uuid"), "parent_uuid", F.lit("subject").alias("source"))
    forks = recs.filter(
        (F.col("content") == PROCESS_FORK) & F.col("stage").isin(PENDING, STATE)
    ).select(
        *SCOPE, "seq",
        F.col("object_uuid").alias("child_uuid"),
        F.col("subject_uuid").alias("parent_uuid"),
        F.lit("fork").alias("source"),
    )
    return subjects.unionByName(forks)


def file_history(recs: DataFrame) -> DataFrame:
    return recs.filter(
        (F.col("variant") == FILEOBJECT) & (F.col("stage") == STATE) & _dialect_is(THEIA)
    ).select(*SCOPE, "seq", "uuid", F.coalesce(F.col("filename"), F.lit("null")).alias("name"))


def _keyed(h: DataFrame, child: str) -> DataFrame:
    return h.withColumnRenamed(child, "uuid")


# --- the plan ------------------------------------------------------------------


def _exec_name() -> Column:
    return F.coalesce(F.col("exec"), F.lit(UNKNOWN))


def _load_name() -> Column:
    """Executable name of an execute (theia takes it from the file history)."""
    from_path = F.when(F.col("has_path_wrapper"), F.col("object_path")).otherwise(F.lit(UNKNOWN))
    return F.when(_dialect_is(THEIA), F.col("f_name")).otherwise(from_path)


def _as_is(df: DataFrame, name: str) -> DataFrame:
    return df


def checked_events(recs: DataFrame, keep: Stage = _as_is, history: Stage = _as_is) -> tuple[DataFrame, DataFrame]:
    """``(rw_loads, nets)``: events that need a file or socket, with what they found and ``fault``.

    ``rw_loads`` are executes, reads and writes; only theia looks their file
    up. ``nets`` are network events. These are the only lookups that can turn a
    line into a reject. ``keep(df, name)`` is applied to each frame; jobs pass
    one that writes the frame out, so later steps start from a stored table.
    ``history(df, name)`` is applied to the versions before anything is looked up in
    them; jobs that read a file in pieces add those of its earlier pieces.
    """
    pending = recs.filter(F.col("stage") == PENDING)
    c = F.col("content")
    file_event = c.isin(PROCESS_LOAD, FILE_READ, FILE_WRITE)
    theia_files = asof_lookup(
        pending.filter(_dialect_is(THEIA) & file_event),
        history(file_history(recs), "files").withColumnRenamed("uuid", "object_uuid"),
        SCOPE + ["object_uuid"], ["name"], prefix="f_",
    )
    rw_loads = theia_files.unionByName(pending.filter(~_dialect_is(THEIA) & file_event), allowMissingColumns=True)
    undeclared = F.struct(F.lit(DROP).alias("severity"), F.lit("file not declared in this part").alias("reason"))
    no_time = F.struct(F.lit(ERROR).alias("severity"), F.lit("missing timestampNanos").alias("reason"))
    fault = F.when(_dialect_is(THEIA) & ~_flag("f_found"), undeclared).when(
        _dialect_is(THEIA) & (c == PROCESS_LOAD) & F.col("ts").isNull(), no_time
    )
    return keep(rw_loads.withColumn("fault", fault), "rw_loads"), keep(with_sockets(recs, history), "nets")


def with_sockets(recs: DataFrame, history: Stage = _as_is) -> DataFrame:
    """Network events with the socket in force, and the fault of those without one."""
    nets = asof_lookup(
        recs.filter((F.col("stage") == PENDING) & (F.col("content") == NET_CONNECT)),
        history(flow_history(recs), "flows").withColumnRenamed("uuid", "object_uuid"),
        SCOPE + ["object_uuid"], ["sip", "dip", "sport", "dport"], prefix="n_",
    )
    undeclared = F.struct(F.lit(DROP).alias("severity"), F.lit("socket not declared in this part").alias("reason"))
    return nets.withColumn("fault", F.when(~F.col("n_found"), undeclared))


def with_parents(recs: DataFrame, rw_loads: DataFrame, history: Stage = _as_is) -> DataFrame:
    """The executes among ``rw_loads`` that passed, with their parent and executable name."""
    return asof_lookup(
        rw_loads.filter((F.col("content") == PROCESS_LOAD) & F.col("fault").isNull()),
        history(_keyed(parent_history(recs), "child_uuid"), "parents").withColumnRenamed("uuid", "subject_uuid"),
        SCOPE + ["subject_uuid"], ["parent_uuid"], prefix="p_",
    ).withColumn("load_name", _load_name())


def name_inputs(recs: DataFrame, keep: Stage = _as_is, history: Stage = _as_is) -> tuple[DataFrame, DataFrame, DataFrame]:
    rw_loads, nets = checked_events(recs, keep, history)
    return keep(with_parents(recs, rw_loads, history), "loads"), rw_loads, nets


JUDGED = ["line_id", "capture", "dialect", "file_idx", "seq", "outcome", "reason", "line"]


def judge(recs: DataFrame, rw_loads: DataFrame, nets: DataFrame) -> DataFrame:
    """Every line with its final outcome; rejected ones with their text."""
    done = recs.filter((F.col("stage") != PENDING) | (F.col("content") == PROCESS_FORK))
    settled = F.when(F.col("stage") == PENDING, F.lit(EDGE)).otherwise(F.col("stage"))
    parts = [(done, settled)] + [(part, F.coalesce("fault.severity", F.lit(EDGE))) for part in (rw_loads, nets)]
    first, *rest = [
        part.withColumn("outcome", outcome)
        .withColumn("reason", F.col("fault.reason"))
        .withColumn("line", F.when(F.col("outcome").isin(DROP, ERROR), F.col("line")))
        .select(*JUDGED)
        for part, outcome in parts
    ]
    for part in rest:
        first = first.unionByName(part)
    return first


def with_names(
    recs: DataFrame, probes: DataFrame, inputs: tuple[DataFrame, DataFrame, DataFrame], history: Stage = _as_is
) -> DataFrame:
    """``probes`` with ``looked_name``, the name in force of the process ``name_key``."""
    phase = F.when(_dialect_is(FIVEDIRECTIONS) & (F.col("content") == PROCESS_LOAD), F.lit(AFTER_OWN_LINE)).otherwise(F.lit(BEFORE_OWN_LINE))
    looked = asof_lookup(
        probes, history(name_history(recs, *inputs), "names").withColumnRenamed("uuid", "name_key"), SCOPE + ["name_key"], ["name"],
        probe_phase=phase, prefix="m_",
    )
    return looked.withColumn("looked_name", F.coalesce(F.col("m_name"), F.lit(UNKNOWN)))


def executes(recs: DataFrame, inputs: tuple[DataFrame, DataFrame, DataFrame]) -> DataFrame:
    """The two edges of every execute; its parent's name is the only name looked up."""
    loads = inputs[0]
    named = with_names(recs, loads.filter("p_found").withColumn("name_key", F.col("p_parent_uuid")), inputs)
    return exec_edges(named.unionByName(loads.filter("not p_found"), allowMissingColumns=True))


def resolve(recs: DataFrame, keep: Stage = _as_is, history: Stage = _as_is) -> tuple[DataFrame, DataFrame]:
    """``(judged, edges)``: every line with its final outcome, and the edge table.

    ``recs`` are classified records with :func:`line_faults` applied.
    ``keep`` stores intermediate frames, and ``history`` may add to the versions (see :func:`checked_events`).
    """
    inputs = loads, rw_loads, nets = name_inputs(recs, keep, history)
    c = F.col("content")

    # Name lookups: actor names of theia and fivedirections reads, writes and
    # network events; parent names of executes with a known parent.
    actors = (
        rw_loads.filter(c.isin(FILE_READ, FILE_WRITE) & F.col("fault").isNull())
        .unionByName(nets.filter(F.col("fault").isNull()), allowMissingColumns=True)
    )
    named_actor = actors.filter(_dialect_is(THEIA, FIVEDIRECTIONS)).withColumn("name_key", F.col("subject_uuid"))
    parents = loads.filter("p_found").withColumn("name_key", F.col("p_parent_uuid"))
    looked = with_names(recs, named_actor.unionByName(parents, allowMissingColumns=True), inputs, history)
    actors = looked.filter(c != PROCESS_LOAD).unionByName(actors.filter(_dialect_is(TRACE, CADETS)), allowMissingColumns=True)
    loads = looked.filter(c == PROCESS_LOAD).unionByName(loads.filter("not p_found"), allowMissingColumns=True)
    forks = recs.filter((F.col("stage") == PENDING) & (c == PROCESS_FORK))
    edges = (
        fork_edges(forks)
        .unionByName(exec_edges(loads))
        .unionByName(file_edges(actors.filter(c.isin(FILE_READ, FILE_WRITE))))
        .unionByName(net_edges(actors.filter(c == NET_CONNECT)))
    )
    return judge(recs, rw_loads, nets), edges


def five_names(recs: DataFrame) -> DataFrame:
    """fivedirections: every execute with a path names its subject, whatever else it lacks."""
    return recs.filter(
        _dialect_is(FIVEDIRECTIONS) & (F.col("content") == PROCESS_LOAD) & F.col("object_path").isNotNull()
    ).select(*SCOPE, "seq", F.col("subject_uuid").alias("uuid"), F.col("object_path").alias("name"))


def name_history(recs: DataFrame, loads: DataFrame, rw_loads: DataFrame, nets: DataFrame) -> DataFrame:
    """Process-name writes ``(capture, file_idx, seq, uuid, name)`` of every dialect.

    trace and cadets: a Subject resets its name to ``unknown``; a fork names
    both ends by ``exec``; a read, write or network event names its actor by
    ``exec`` (even when the socket is unknown); an execute with a known
    parent names its subject after the executable. theia: a Subject writes
    its path (even null) to itself and to its parent; an execute whose file
    is known names its subject after the file. fivedirections: an execute
    with a path names its subject after the path.
    """
    cols = [*SCOPE, "seq", "uuid", "name"]
    state = F.col("stage") == STATE
    subjects = recs.filter((F.col("variant") == SUBJECT) & state)
    tc_subject = subjects.filter(_dialect_is(TRACE, CADETS)).select(*SCOPE, "seq", "uuid", F.lit(UNKNOWN).alias("name"))
    theia_self = subjects.filter(_dialect_is(THEIA)).select(*SCOPE, "seq", "uuid", F.col("path").alias("name"))
    theia_parent = subjects.filter(_dialect_is(THEIA)).select(*SCOPE, "seq", F.col("parent_uuid").alias("uuid"), F.col("path").alias("name"))

    forks = recs.filter((F.col("content") == PROCESS_FORK) & (F.col("stage") == PENDING) & _dialect_is(TRACE, CADETS))
    fork_names = forks.select(
        *SCOPE, "seq",
        F.explode(F.array(F.col("subject_uuid"), F.col("object_uuid"))).alias("uuid"),
        _exec_name().alias("name"),
    )
    tc_rw = rw_loads.filter(_dialect_is(TRACE, CADETS) & F.col("content").isin(FILE_READ, FILE_WRITE) & F.col("fault").isNull())
    tc_net = nets.filter(_dialect_is(TRACE, CADETS))
    actor_names = tc_rw.unionByName(tc_net, allowMissingColumns=True).select(
        *SCOPE, "seq", F.col("subject_uuid").alias("uuid"), _exec_name().alias("name")
    )
    exec_names = loads.filter((_dialect_is(TRACE, CADETS) & F.col("p_found")) | _dialect_is(THEIA)).select(
        *SCOPE, "seq", F.col("subject_uuid").alias("uuid"), F.col("load_name").alias("name")
    )
    out = tc_subject
    for part in (theia_self, theia_parent, fork_names, actor_names, exec_names, five_names(recs)):
        out = out.unionByName(part.select(*cols))
    return out


# --- edges -------------------------------------------------------------------------


def _host() -> Column:
    return uuid_low64("host_uuid").alias("host_id")


def _actor(uuid_col: str, name: Column) -> list[Column]:
    k = name_uuid_keys(uuid_col)
    return [k["low32"].alias("proc_pid"), k["msb"].alias("proc_ts"), name.alias("proc_name"), F.lit("").alias("proc_cmdline")]


def _child(uuid_col: str, name: Column) -> list[Column]:
    k = name_uuid_keys(uuid_col)
    return [k["low32"].alias("child_pid"), k["msb"].alias("child_ts"), name.alias("child_name"), F.lit("fork").alias("child_cmdline")]


ORDER = ["line_id", "capture", "dialect", "file_idx", "seq"]


def fork_edges(forks: DataFrame) -> DataFrame:
    """trace and cadets forks: subject forks object, both named by ``exec``, at time 0."""
    name = _exec_name()
    e = forks.filter(_dialect_is(TRACE, CADETS)).select(
        *ORDER, F.lit(0).alias("sub"), _host(), F.lit(PROCESS_FORK).alias("content"),
        F.lit(0).cast("bigint").alias("ts"), F.col("ts").alias("src_ts"),
        *_actor("subject_uuid", name), *_child("object_uuid", name),
    )
    return uniform_cdm(e)


def exec_edges(loads: DataFrame) -> DataFrame:
    """An execute gives a synthetic fork from its parent (when known) and a load of the file."""
    fork_ts = (
        F.when(_dialect_is(TRACE), F.lit(0).cast("bigint"))
        .when(_dialect_is(CADETS), F.col("ts") - 1)
        .otherwise(F.col("ts"))
    )
    forks = loads.filter(F.col("p_found")).select(
        *ORDER, F.lit(0).alias("sub"), _host(), F.lit(PROCESS_FORK).alias("content"),
        fork_ts.alias("ts"), F.col("ts").alias("src_ts"),
        *_actor("p_parent_uuid", F.col("looked_name")),
        *_child("subject_uuid", F.col("load_name")),
    )
    obj = name_uuid_keys("object_uuid")
    load = loads.select(
        *ORDER, F.when(F.col("p_found"), F.lit(1)).otherwise(F.lit(0)).alias("sub"), _host(),
        F.lit(PROCESS_LOAD).alias("content"), F.col("ts").alias("ts"), F.col("ts").alias("src_ts"),
        *_actor("subject_uuid", F.col("load_name")),
        obj["msb"].alias("file_id"), F.col("load_name").alias("file_path"),
    )
    return uniform_cdm(forks).unionByName(uniform_cdm(load))


def _actor_name() -> Column:
    return F.when(_dialect_is(TRACE, CADETS), _exec_name()).otherwise(F.col("looked_name"))


def file_edges(rw: DataFrame) -> DataFrame:
    path = (
        F.when(_dialect_is(THEIA), F.col("f_name"))
        .when(_dialect_is(TRACE) & ~_flag("has_path_wrapper"), F.lit(UNKNOWN))
        .otherwise(F.col("object_path"))
    )
    obj = name_uuid_keys("object_uuid")
    e = rw.select(
        *ORDER, F.lit(0).alias("sub"), _host(), "content", F.col("ts").alias("ts"), F.col("ts").alias("src_ts"),
        *_actor("subject_uuid", _actor_name()),
        obj["msb"].alias("file_id"), path.alias("file_path"),
    )
    return uniform_cdm(e)


def net_edges(nets: DataFrame) -> DataFrame:
    e = nets.select(
        *ORDER, F.lit(0).alias("sub"), _host(), "content", F.col("ts").alias("ts"), F.col("ts").alias("src_ts"),
        *_actor("subject_uuid", _actor_name()),
        F.col("n_sip").alias("sip"), F.col("n_dip").alias("dip"),
        F.col("n_sport").alias("sport"), F.col("n_dport").alias("dport"), "direction",
        F.col("n_seq").alias("flow_seq"),
    )
    return uniform_cdm(e)


def uniform_cdm(df: DataFrame) -> DataFrame:
    return uniform(df)
