"""Normalisation of the Windows event-trace dialect (Windows 10, Server 2012).

One flat JSON object per event. The clock is the line's position in its
capture (``seq``): logged times are ignored and skipped lines still use up a
tick. Processes are keyed by ``(logged pid, lsb U(name))``, files by the path,
the host is a constant. No state crosses lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from provenant.functions.jsonlines import JSON_OPTIONS, struct_of, with_decoded
from provenant.functions.keys import constant_host_lsb, name_uuid_lsb
from provenant.functions.parse import grouped_port, ipv4_struct, parse_int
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
    UNMAPPED,
    first_fault,
    kind_lookup,
)

HOST_ADDRESS = "192.168.0.74"
START, STOP = "Process/Start", "Process/Stop"

# Event name -> (edge kind, direction); names match exactly.
EVENT_KINDS = {
    "Process/Start": (PROCESS_EXEC, None),
    "Process/Stop": (PROCESS_EXEC, None),
    "FileIO/Read": (FILE_READ, None),
    "Image/Load": (FILE_READ, None),
    "FileIO/Write": (FILE_WRITE, None),
    "TcpIp/Recv": (NET_CONNECT, IN),
    "TcpIp/Send": (NET_CONNECT, OUT),
}

RECORD_FIELDS = {
    "event_name": "EventName",
    "pid_text": "PID",
    "pname": "PName",
    "parent_id": "ParentID",
    "ppname": "PPName",
    "command_line": "CommandLine",
    "image_file_name": "ImageFileName",
    "file_name": "FileName",
    "saddr": "saddr",
    "daddr": "daddr",
    "sport": "sport",
    "dport": "dport",
}

SCHEMA = struct_of([(key, StringType()) for key in RECORD_FIELDS.values()])
PID_SCHEMA = struct_of([("PID", IntegerType())])


def integer_pid(line: Column) -> Column:
    """``PID`` when it is written as a JSON integer, else null."""
    return F.from_json(line, PID_SCHEMA, JSON_OPTIONS)["PID"]


def decode_records(lines: DataFrame, all_pids: bool = False) -> DataFrame:
    """Every Windows line with decoded fields and an ``is_object`` flag.

    ``pid`` (the integer form) is only read by the process events, so it is
    decoded for those alone unless ``all_pids`` asks for every row.
    """
    base = with_decoded(lines.select("line_id", "capture", "dialect", "file_idx", "seq", "line"), SCHEMA).select(
        "line_id", "capture", "dialect", "file_idx", "seq", "line",
        F.col("j").isNotNull().alias("is_object"),
        *[F.col("j")[key].alias(name) for name, key in RECORD_FIELDS.items()],
    )
    wanted = F.col("is_object") if all_pids else F.col("event_name").isin(START, STOP)
    return base.withColumn("pid", F.when(wanted, integer_pid(F.col("line"))))


def records(lines: DataFrame) -> DataFrame:
    cols = ["line_id", "capture", "seq", "event_name", "pid", "pid_text", "pname", "parent_id", "ppname",
            "command_line", "image_file_name", "file_name", "saddr", "daddr", "sport", "dport"]
    return decode_records(lines, all_pids=True).filter("is_object").select(*cols)


def classify(recs: DataFrame) -> DataFrame:
    content, direction = kind_lookup(F.col("event_name"), EVENT_KINDS)
    return recs.withColumn("content", content).withColumn("direction", direction)


def missing(name: str) -> Column:
    return F.col(name).isNull()


def normalize(lines: DataFrame, host: str = HOST_ADDRESS) -> DataFrame:
    """Decode and judge every Windows line: one row per line with its outcome.

    ``host`` is the address of the machine that wrote the log.
    """
    r = classify(decode_records(lines))
    name = F.col("event_name")
    is_start = name == START
    is_stop = name == STOP
    content = F.col("content")
    is_file = content.isin(FILE_READ, FILE_WRITE)
    is_net = content == NET_CONNECT
    pid_int = parse_int(F.col("pid_text"))
    start_parent = parse_int(F.col("parent_id"))
    stop_child = parse_int(F.substring_index(F.col("parent_id"), ",", 1))
    # Read once per line, as the checks and the edge both use them.
    read = {"sip": ipv4_struct("saddr"), "dip": ipv4_struct("daddr"), "sport_no": grouped_port("sport"), "dport_no": grouped_port("dport")}
    r = r.withColumns({c: F.when(is_net, value) for c, value in read.items()})
    sip, dip, sport, dport = map(F.col, read)
    fault = first_fault(
        [
            (~F.col("is_object"), DROP, "not a JSON object"),
            (missing("event_name"), ERROR, "missing EventName"),
            (is_start & missing("parent_id"), DROP, "process start without ParentID"),
            (is_start & start_parent.isNull(), ERROR, "ParentID is not an integer"),
            (is_start & missing("pid"), ERROR, "missing PID"),
            (is_start & missing("pname"), ERROR, "missing PName"),
            (is_start & missing("ppname"), ERROR, "missing PPName"),
            (is_start & missing("command_line"), ERROR, "missing CommandLine"),
            (is_stop & missing("image_file_name"), ERROR, "missing ImageFileName"),
            (is_stop & missing("parent_id"), ERROR, "missing ParentID"),
            (is_stop & missing("command_line"), ERROR, "missing CommandLine"),
            (is_stop & missing("pid"), ERROR, "missing PID"),
            (is_stop & stop_child.isNull(), ERROR, "ParentID is not an integer before its first comma"),
            ((is_file | is_net) & missing("pname"), DROP, "missing PName"),
            ((is_file | is_net) & pid_int.isNull(), ERROR, "PID is not an integer"),
            (is_file & missing("file_name"), ERROR, "missing FileName"),
            (is_net & sip.isNull(), ERROR, "unusable saddr"),
            (is_net & dip.isNull(), ERROR, "unusable daddr"),
            (is_net & sport.isNull(), ERROR, "unusable sport"),
            (is_net & dport.isNull(), ERROR, "unusable dport"),
        ]
    )
    r = r.withColumn("fault", fault)
    outcome = (
        F.when(F.col("fault").isNotNull(), F.col("fault.severity"))
        .when(content.isNull(), F.lit(UNMAPPED))
        .otherwise(F.lit(EDGE))
    )
    stop_name = F.substring_index(F.col("image_file_name"), ".", 1)
    actor_name = F.when(is_start, F.col("ppname")).when(is_stop, stop_name).otherwise(F.col("pname"))
    child_name = F.when(is_start, F.col("pname")).when(is_stop, stop_name)
    actor_pid = F.when(is_start, start_parent).when(is_stop, F.col("pid")).otherwise(pid_int)
    child_pid = F.when(is_start, F.col("pid")).when(is_stop, stop_child)
    r = r.withColumn("outcome", outcome).withColumn("actor_name", actor_name).withColumn("child_name", child_name)
    return r.select(
        "line_id", "capture", "dialect", "file_idx", "seq", "line", "outcome",
        F.col("fault.reason").alias("reason"),
        F.col("event_name").alias("event_type"),
        F.lit(0).alias("sub"),
        constant_host_lsb(host).alias("host_id"),
        "content",
        F.col("seq").alias("ts"),
        F.lit(None).cast("bigint").alias("src_ts"),
        actor_pid.alias("proc_pid"),
        name_uuid_lsb("actor_name").alias("proc_ts"),
        F.col("actor_name").alias("proc_name"),
        F.lit("").alias("proc_cmdline"),
        child_pid.alias("child_pid"),
        F.when(F.col("child_name").isNotNull(), name_uuid_lsb("child_name")).alias("child_ts"),
        "child_name",
        F.when(is_start | is_stop, F.col("command_line")).alias("child_cmdline"),
        F.when(is_file, name_uuid_lsb("file_name")).alias("file_id"),
        F.when(is_file, F.col("file_name")).alias("file_path"),
        "sip",
        "dip",
        sport.alias("sport"),
        dport.alias("dport"),
        F.when(is_net, F.col("direction")).alias("direction"),
    )
