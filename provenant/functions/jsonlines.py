"""Decoding JSON log lines into typed structs.

Each dialect declares only the keys its jobs read. Integer leaves are typed, so a
value of another JSON type reads as null without spoiling the rest of the record
(Spark's partial JSON results). Text leaves take any value; ``text`` turns those
that weren't text into nulls. Keys are matched exactly, so dotted names such as
``evt.type`` are single keys and case matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}

# What numbers, booleans, arrays and objects read as in a text leaf.
NOT_ALWAYS_TEXT = r"(?s)^(-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?|true|false|[\[{].*)$"


def struct_of(fields: list[tuple[str, DataType]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


def with_decoded(lines: DataFrame, schema: StructType, name: str = "j") -> DataFrame:
    """``lines`` with ``line`` parsed into the struct ``name``, null unless it is exactly one JSON object.

    A parser stops at the end of the first value. Between brackets and with an
    empty object behind it, a line with anything after its object gives no array,
    or one of another length.
    """
    listed = F.from_json(F.concat(F.lit("["), F.col("line"), F.lit(", {}]")), ArrayType(schema), JSON_OPTIONS)
    return lines.withColumn(name, listed).withColumn(name, F.when(F.size(name) == 2, F.get(name, F.lit(0))))


def text(value: Column, *path: str) -> Column:
    """The decoded text leaf ``value``, null if the JSON value at ``path`` of ``line`` is no text.

    Only values that may have been of another type are looked up in the line again.
    """
    at = "$" + "".join(f"['{key}']" for key in path)
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(F.col("line")), at, "variant"))
    return F.when(value.isNull() | ~value.rlike(NOT_ALWAYS_TEXT), value).when(kind == "STRING", value)
