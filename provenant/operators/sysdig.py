"""Normalisation of the sysdig (Ubuntu) dialect.

One flat JSON object per system call. Processes are keyed by their command
line, so equal command lines are one vertex whatever the pid; files by the
descriptor name; the host is a constant. No state crosses lines, so the whole
job is one projection: decode, classify, validate, key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from provenant.functions.jsonlines import struct_of, text, with_decoded
from provenant.functions.keys import constant_host_lsb, with_name_keys
from provenant.functions.parse import digits_address_number, parse_int
from provenant.operators.edges import (
    DROP,
    EDGE,
    ERROR,
    FILE_READ,
    FILE_WRITE,
    IN,
    NET_CONNECT,
    OUT,
    PROCESS_EXEC,
    PROCESS_FORK,
    UNMAPPED,
    first_fault,
    kind_lookup,
)

HOST_ADDRESS = "127.0.0.1"

# System call name -> (edge kind, direction); names match exactly.
SYSCALL_KINDS = {
    "fork": (PROCESS_FORK, None),
    "clone": (PROCESS_FORK, None),
    "execve": (PROCESS_EXEC, None),
    "read": (FILE_READ, None),
    "readv": (FILE_READ, None),
    "write": (FILE_WRITE, None),
    "writev": (FILE_WRITE, None),
    "recvmsg": (NET_CONNECT, IN),
    "recvfrom": (NET_CONNECT, IN),
    "sendmsg": (NET_CONNECT, OUT),
    "send": (NET_CONNECT, OUT),
    "sendto": (NET_CONNECT, OUT),
}

SCHEMA = struct_of(
    [
        ("evt.type", StringType()),
        ("evt.time", LongType()),
        ("proc.name", StringType()),
        ("proc.cmdline", StringType()),
        ("proc.pname", StringType()),
        ("proc.pcmdline", StringType()),
        ("fd.name", StringType()),
    ]
)

RECORD_FIELDS = {
    "evt_type": "evt.type",
    "evt_time": "evt.time",
    "proc_name": "proc.name",
    "proc_cmdline": "proc.cmdline",
    "proc_pname": "proc.pname",
    "proc_pcmdline": "proc.pcmdline",
    "fd_name": "fd.name",
}


def decode_records(lines: DataFrame) -> DataFrame:
    """Every sysdig line with its decoded fields and an ``is_object`` flag."""
    read = lambda key: F.col("j")[key] if key == "evt.time" else text(F.col("j")[key], key)
    return with_decoded(lines.select("line_id", "capture", "dialect", "file_idx", "seq", "line"), SCHEMA).select(
        "line_id", "capture", "dialect", "file_idx", "seq", "line",
        F.col("j").isNotNull().alias("is_object"),
        *[read(key).alias(name) for name, key in RECORD_FIELDS.items()],
    )


def records(lines: DataFrame) -> DataFrame:
    """Typed table of the lines that are JSON objects."""
    return decode_records(lines).filter("is_object").select(
        "line_id", "capture", "file_idx", "seq", *RECORD_FIELDS
    )


def classify(recs: DataFrame) -> DataFrame:
    content, direction = kind_lookup(F.col("evt_type"), SYSCALL_KINDS)
    return recs.withColumn("content", content).withColumn("direction", direction)


def _with_socket_pair(r: DataFrame, is_net: Column) -> DataFrame:
    """``pair``: the endpoints ``src:port->dst:port`` of network calls as lossy numbers; null when unparsable.

    Each step is a column, so that the steps after it don't evaluate it again.
    """
    ends, rest = F.col("ends"), F.col("rest")
    colon, dash, rcolon = F.col("colon"), F.col("dash"), F.col("rcolon")
    r = r.withColumn("ends", F.when(is_net, F.col("fd_name")))
    r = r.withColumns({
        "colon": F.instr(ends, ":"),
        "dash": F.instr(ends, "-"),
        "rest": ends.substr(F.instr(ends, ">") + 1, F.length(ends)),
    })
    r = r.withColumn("rcolon", F.instr(rest, ":"))
    r = r.withColumns({
        "src": F.substring_index(ends, ":", 1),
        "sport_text": F.when(dash - colon - 1 >= 0, ends.substr(colon + 1, dash - colon - 1)),
        "dst": F.when(rcolon > 0, rest.substr(F.lit(1), rcolon - 1)),
        "dport_text": F.when(rcolon > 0, rest.substr(rcolon + 1, F.length(rest))),
    })
    read = {
        "sip": digits_address_number(F.col("src")),
        "sport": parse_int(F.col("sport_text")),
        "dip": digits_address_number(F.col("dst")),
        "dport": parse_int(F.col("dport_text")),
    }
    ok = F.col("sip").isNotNull() & F.col("dip").isNotNull() & F.col("sport").isNotNull() & F.col("dport").isNotNull()
    return r.withColumns(read).withColumn("pair", F.when(ok, F.struct(*read)))


def missing(name: str) -> Column:
    return F.col(name).isNull()


def _address(n: Column) -> Column:
    return F.struct(
        n.alias("address"),
        F.lit(0).alias("address_1"),
        F.lit(0).alias("address_2"),
        F.lit(0).alias("address_3"),
    )


def normalize(lines: DataFrame, host: str = HOST_ADDRESS) -> DataFrame:
    """Decode and judge every sysdig line: one row per line with its outcome.

    ``outcome`` is edge, drop, error or unmapped; edge rows carry the uniform
    edge columns, drop and error rows a ``reason``. ``host`` is the address of
    the machine that wrote the log.
    """
    r = classify(decode_records(lines))
    content = F.col("content")
    is_proc = content.isin(PROCESS_FORK, PROCESS_EXEC)
    is_file = content.isin(FILE_READ, FILE_WRITE)
    is_net = content == NET_CONNECT
    fd = F.col("fd_name")
    # Read once per line, as the checks and the edge both use it.
    r = _with_socket_pair(r, is_net)
    pair = F.col("pair")
    fault = first_fault(
        [
            (~F.col("is_object"), DROP, "not a JSON object"),
            (missing("evt_type"), ERROR, "missing evt.type"),
            (is_proc & missing("proc_pcmdline"), DROP, "process call without proc.pcmdline"),
            (is_proc & missing("evt_time"), ERROR, "missing evt.time"),
            (is_proc & missing("proc_name"), ERROR, "missing proc.name"),
            (is_proc & missing("proc_cmdline"), ERROR, "missing proc.cmdline"),
            (is_proc & missing("proc_pname"), ERROR, "missing proc.pname"),
            ((is_file | is_net) & fd.isNull(), DROP, "missing fd.name"),
            (is_net & ~(fd.contains(":") & fd.contains("->")), DROP, "fd.name is not an address pair"),
            ((is_file | is_net) & missing("proc_cmdline"), ERROR, "missing proc.cmdline"),
            (is_net & pair.isNull(), ERROR, "unparsable address pair"),
            ((is_file | is_net) & missing("proc_name"), ERROR, "missing proc.name"),
            ((is_file | is_net) & missing("evt_time"), ERROR, "missing evt.time"),
        ]
    )
    r = r.withColumn("fault", fault)
    outcome = (
        F.when(F.col("fault").isNotNull(), F.col("fault.severity"))
        .when(content.isNull(), F.lit(UNMAPPED))
        .otherwise(F.lit(EDGE))
    )
    actor_cmd = F.when(is_proc, F.col("proc_pcmdline")).otherwise(F.col("proc_cmdline"))
    r = r.withColumns({
        "outcome": outcome,
        "actor": actor_cmd,
        "child": F.when(is_proc, F.col("proc_cmdline")),
        "file": F.when(is_file, fd),
    })
    r = with_name_keys(r, "actor", "child", "file")
    return r.select(
        "line_id", "capture", "dialect", "file_idx", "seq", "line", "outcome",
        F.col("fault.reason").alias("reason"),
        F.col("evt_type").alias("event_type"),
        F.lit(0).alias("sub"),
        constant_host_lsb(host).alias("host_id"),
        "content",
        F.col("evt_time").alias("ts"),
        F.col("evt_time").alias("src_ts"),
        F.col("actor_hash32").alias("proc_pid"),
        F.col("actor_lsb").alias("proc_ts"),
        F.when(is_proc, F.col("proc_pname")).otherwise(F.col("proc_name")).alias("proc_name"),
        F.col("actor").alias("proc_cmdline"),
        F.col("child_hash32").alias("child_pid"),
        F.col("child_lsb").alias("child_ts"),
        F.when(is_proc, F.col("proc_name")).alias("child_name"),
        F.col("child").alias("child_cmdline"),
        F.col("file_lsb").alias("file_id"),
        F.col("file").alias("file_path"),
        F.when(is_net, _address(F.col("pair.sip"))).alias("sip"),
        F.when(is_net, _address(F.col("pair.dip"))).alias("dip"),
        F.when(is_net, F.col("pair.sport")).alias("sport"),
        F.when(is_net, F.col("pair.dport")).alias("dport"),
        F.when(is_net, F.col("direction")).alias("direction"),
    )
