"""Decoding and line-local rules of the four CDM dialects.

CDM lines are ``{"datum": {"com.bbn.tc.schema.avro.cdm18.<Variant>": {...}}}``
with optional values in union wrappers (``{"string": ...}``) and references
as ``{"com.bbn.tc.schema.avro.cdm18.UUID": ...}``. A line is read once, with a
schema of only the keys the jobs use, into one flat row that carries the
fields of whichever variant it holds. Precedence when a datum holds several:
Event, NetFlowObject, Subject, FileObject.

The dialects (trace, cadets, theia, fivedirections) share the decoder and
differ in small rules; every rule here is a column expression keyed on the
``dialect`` column, so all CDM captures run through one plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, MapType, StringType, StructField, StructType

from provenant.functions.jsonlines import JSON_OPTIONS, text, with_decoded
from provenant.operators.edges import (
    FILE_READ,
    FILE_WRITE,
    IN,
    NET_CONNECT,
    OUT,
    PROCESS_FORK,
    PROCESS_LOAD,
    kind_lookup,
)

NS = "com.bbn.tc.schema.avro.cdm18"
UUID_KEY = f"{NS}.UUID"
EVENT, NETFLOW, SUBJECT, FILEOBJECT = "Event", "NetFlowObject", "Subject", "FileObject"

TRACE, CADETS, THEIA, FIVEDIRECTIONS = "trace", "cadets", "theia", "fivedirections"
CDM_DIALECTS_ORDER = (TRACE, CADETS, THEIA, FIVEDIRECTIONS)

# CDM event type -> (edge kind, direction); names match exactly. theia drops EVENT_FORK.
EVENT_KINDS = {
    "EVENT_FORK": (PROCESS_FORK, None),
    "EVENT_EXECUTE": (PROCESS_LOAD, None),
    "EVENT_READ": (FILE_READ, None),
    "EVENT_WRITE": (FILE_WRITE, None),
    "EVENT_RECVFROM": (NET_CONNECT, IN),
    "EVENT_SENDTO": (NET_CONNECT, OUT),
    "EVENT_CONNECT": (NET_CONNECT, OUT),
}


def _s(name: str) -> StructField:
    return StructField(name, StringType(), True)


def _ref(name: str) -> StructField:
    return StructField(name, StructType([_s(UUID_KEY)]), True)


def _map(name: str, *keys: str) -> StructField:
    return StructField(name, StructType([StructField("map", StructType([_s(k) for k in keys]), True)]), True)


EVENT_TYPE = StructType(
    [
        _s("type"),
        _s("hostId"),
        StructField("timestampNanos", LongType(), True),
        _ref("subject"),
        _ref("predicateObject"),
        StructField("predicateObjectPath", StructType([_s("string")]), True),
        _map("properties", "exec"),
    ]
)
SUBJECT_TYPE = StructType([_s("uuid"), _ref("parentSubject"), _map("properties", "path")])
NETFLOW_TYPE = StructType(
    [
        _s("uuid"),
        _s("localAddress"),
        StructField("localPort", IntegerType(), True),
        _s("remoteAddress"),
        StructField("remotePort", IntegerType(), True),
    ]
)
FILEOBJECT_TYPE = StructType([_s("uuid"), StructField("baseObject", StructType([_map("properties", "filename")]), True)])

SCHEMA = StructType(
    [
        StructField(
            "datum",
            StructType(
                [
                    StructField(f"{NS}.{EVENT}", EVENT_TYPE, True),
                    StructField(f"{NS}.{NETFLOW}", NETFLOW_TYPE, True),
                    StructField(f"{NS}.{SUBJECT}", SUBJECT_TYPE, True),
                    StructField(f"{NS}.{FILEOBJECT}", FILEOBJECT_TYPE, True),
                ]
            ),
            True,
        )
    ]
)

# Only the datum's key set, for counting variants.
DATUM_KEYS_SCHEMA = StructType([StructField("datum", MapType(StringType(), StringType()), True)])

RECORD_COLUMNS = [
    "line_id", "capture", "dialect", "file_idx", "seq",
    "is_object", "has_datum", "variant",
    # Event
    "event_type", "host_uuid", "ts", "subject_uuid", "object_uuid",
    "object_path", "has_path_wrapper", "has_map", "exec",
    # Subject, NetFlowObject, FileObject
    "uuid", "parent_uuid", "has_parent", "path",
    "local_address", "local_port", "remote_address", "remote_port",
    "filename",
]


def _ref_uuid(ref: Column) -> Column:
    return F.lower(ref[UUID_KEY])


def decode_records(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per CDM line with its variant and the fields the rules read.

    ``variant`` is Event, NetFlowObject, Subject or FileObject by precedence,
    null for objects holding none of them. ``has_map`` is about the variant's own
    property map (``baseObject.properties.map`` for FileObject). ``line`` and
    the columns in ``keep`` are carried through.
    """
    d = F.col("j.datum")
    ev, nf, su, fo = (d[f"{NS}.{v}"] for v in (EVENT, NETFLOW, SUBJECT, FILEOBJECT))
    variant = (
        F.when(ev.isNotNull(), F.lit(EVENT))
        .when(nf.isNotNull(), F.lit(NETFLOW))
        .when(su.isNotNull(), F.lit(SUBJECT))
        .when(fo.isNotNull(), F.lit(FILEOBJECT))
    )
    kept = dict.fromkeys(["line_id", "capture", "dialect", "file_idx", "seq", "line", *keep])
    staged = with_decoded(lines.select(*kept), SCHEMA).withColumn("is_object", F.col("j").isNotNull())

    def leaf(kind: str, *path: str) -> Column:
        value = d[f"{NS}.{kind}"]
        for key in path:
            value = value[key]
        return text(value, "datum", f"{NS}.{kind}", *path)

    is_ev = variant == EVENT
    is_nf = variant == NETFLOW
    is_su = variant == SUBJECT
    is_fo = variant == FILEOBJECT
    subject_raw = leaf(EVENT, "subject", UUID_KEY)
    object_raw = leaf(EVENT, "predicateObject", UUID_KEY)
    entity_uuid = F.when(is_nf, leaf(NETFLOW, "uuid")).when(is_su, leaf(SUBJECT, "uuid")).when(is_fo, leaf(FILEOBJECT, "uuid"))
    has_map = (
        F.when(is_ev, ev["properties"]["map"].isNotNull())
        .when(is_su, su["properties"]["map"].isNotNull())
        .when(is_fo, fo["baseObject"]["properties"]["map"].isNotNull())
    )
    return staged.select(
        *kept,
        "is_object",
        (F.col("is_object") & d.isNotNull()).alias("has_datum"),
        F.when(F.col("is_object"), variant).alias("variant"),
        F.when(is_ev, leaf(EVENT, "type")).alias("event_type"),
        F.when(is_ev, leaf(EVENT, "hostId")).alias("host_uuid"),
        F.when(is_ev, ev["timestampNanos"]).alias("ts"),
        F.when(is_ev, F.lower(subject_raw)).alias("subject_uuid"),
        F.when(is_ev, F.lower(object_raw)).alias("object_uuid"),
        F.when(is_ev, leaf(EVENT, "predicateObjectPath", "string")).alias("object_path"),
        F.when(is_ev, ev["predicateObjectPath"].isNotNull()).alias("has_path_wrapper"),
        has_map.alias("has_map"),
        F.when(is_ev, leaf(EVENT, "properties", "map", "exec")).alias("exec"),
        F.lower(entity_uuid).alias("uuid"),
        F.when(is_su, F.lower(leaf(SUBJECT, "parentSubject", UUID_KEY))).alias("parent_uuid"),
        F.when(is_su, su["parentSubject"].isNotNull()).alias("has_parent"),
        F.when(is_su, leaf(SUBJECT, "properties", "map", "path")).alias("path"),
        F.when(is_nf, leaf(NETFLOW, "localAddress")).alias("local_address"),
        F.when(is_nf, nf["localPort"]).alias("local_port"),
        F.when(is_nf, leaf(NETFLOW, "remoteAddress")).alias("remote_address"),
        F.when(is_nf, nf["remotePort"]).alias("remote_port"),
        F.when(is_fo, leaf(FILEOBJECT, "baseObject", "properties", "map", "filename")).alias("filename"),
    )


def classify(recs: DataFrame) -> DataFrame:
    """Add ``content`` and ``direction``; theia has no fork edges."""
    content, direction = kind_lookup(F.col("event_type"), EVENT_KINDS)
    content = F.when(~((F.col("dialect") == THEIA) & (F.col("event_type") == "EVENT_FORK")), content)
    return recs.withColumn("content", content).withColumn("direction", F.when(content.isNotNull(), direction))


def datum_variant(line: Column) -> Column:
    """The datum's single key after the namespace, else null (for variant counts)."""
    keys = F.map_keys(F.from_json(line, DATUM_KEYS_SCHEMA, JSON_OPTIONS)["datum"])
    only = F.when(F.size(keys) == 1, F.get(keys, 0))
    return F.regexp_replace(only, "^" + NS.replace(".", r"\.") + r"\.", "")
