"""Stable vertex ids as Spark column expressions.

Every process, file and host id on an edge is cut from a version-3 name UUID
(MD5 of the UTF-8 bytes, with the version and variant bits set) or, for CDM
hosts, read straight from the host UUID. All of it runs as built-in
expressions inside whole-stage codegen; no Python is involved.

``U(s)`` splits into four unsigned 32-bit words ``w0..w3`` of the digest,
with ``w1`` and ``w2`` carrying the version and variant bits. Then

* ``msb``   = ``w0 << 32 | w1``  (signed 64-bit)
* ``lsb``   = ``w2 << 32 | w3``  (signed 64-bit)
* ``low32`` = ``w3`` as a signed 32-bit int (the low half of ``lsb``)
* ``hash32`` = ``w0 ^ w1 ^ w2 ^ w3`` as a signed 32-bit int (the
  ``hashCode`` of the UUID)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Canonical 8-4-4-4-12 hex form of a UUID, either case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"


def quoted(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _hex_half(hex_sql: str, i: int) -> str:
    """The first or second half (0, 1) of a 32-digit hex string as a signed 64-bit integer, as SQL."""
    return f"cast(conv(substring({hex_sql}, {16 * i + 1}, 16), 16, -10) as bigint)"


def _low32(x: str) -> str:
    """The low half of a bigint as a signed int (SQL)."""
    return f"cast(shiftright(shiftleft({x}, 32), 32) as int)"


def _digest_sql(arg: str) -> str:
    return f"md5(encode({arg}, 'UTF-8'))"


def _msb_sql(digest: str) -> str:
    return f"(({_hex_half(digest, 0)} & {~0xF000}) | {0x3000})"


def _lsb_sql(digest: str) -> str:
    return f"(({_hex_half(digest, 1)} & {(1 << 62) - 1}) | shiftleft(1L, 63))"


def _hash32_sql(msb: str, lsb: str) -> str:
    return _low32(f"({msb} ^ {lsb} ^ shiftright({msb} ^ {lsb}, 32))")


def _keys_sql(arg: str) -> dict[str, str]:
    h = _digest_sql(arg)
    msb, lsb = _msb_sql(h), _lsb_sql(h)
    return {"msb": msb, "lsb": lsb, "low32": _low32(lsb), "hash32": _hash32_sql(msb, lsb)}


def with_name_keys(df: DataFrame, *names: str) -> DataFrame:
    """``df`` with ``<name>_lsb`` and ``<name>_hash32`` of ``U(value of column name)`` for each of ``names``.

    The digest and its halves are columns of their own, so that each is computed
    once per row even where Spark shares no common subexpressions.
    """
    kept = df.columns
    df = df.selectExpr("*", *[f"{_digest_sql(quoted(n))} AS {quoted(n + '_md5')}" for n in names])
    halves = [
        f"{half(quoted(n + '_md5'))} AS {quoted(n + end)}" for n in names for half, end in ((_msb_sql, "_msb"), (_lsb_sql, "_lsb"))
    ]
    df = df.selectExpr(*map(quoted, kept), *halves)
    hashes = [f"{_hash32_sql(quoted(n + '_msb'), quoted(n + '_lsb'))} AS {quoted(n + '_hash32')}" for n in names]
    return df.selectExpr(*map(quoted, kept), *[quoted(n + "_lsb") for n in names], *hashes)


def name_uuid_keys(name: str) -> Column:
    """All four keys of ``U(value of column name)`` in one struct.

    Built as one SQL expression, so the digest is computed once per row
    (common subexpressions are shared in generated code) and the driver
    sends one expression, not hundreds of column calls.
    """
    parts = ", ".join(f"'{k}', {v}" for k, v in _keys_sql(quoted(name)).items())
    return F.expr(f"named_struct({parts})")


def name_uuid_msb(name: str) -> Column:
    return F.expr(_keys_sql(quoted(name))["msb"])


def name_uuid_lsb(name: str) -> Column:
    return F.expr(_keys_sql(quoted(name))["lsb"])


def name_uuid_low32(name: str) -> Column:
    return F.expr(_keys_sql(quoted(name))["low32"])


def name_uuid_hash32(name: str) -> Column:
    return F.expr(_keys_sql(quoted(name))["hash32"])


def is_canonical_uuid(s: Column) -> Column:
    return F.coalesce(s.rlike(UUID_PATTERN), F.lit(False))


def uuid_low64(name: str) -> Column:
    """Low 64 bits of a canonical UUID text as a signed long, else null.

    This is the CDM host id: the last 16 hex digits, not hashed.
    """
    arg = quoted(name)
    hex32 = f"replace({arg}, '-', '')"
    return F.expr(f"CASE WHEN {arg} RLIKE '{UUID_PATTERN}' THEN {_hex_half(hex32, 1)} END")


def constant_host_lsb(address: str) -> Column:
    """Host id of the flat dialects: ``lsb`` of ``U(address)``, folded to a literal by Catalyst."""
    literal = "'" + address.replace("'", "''") + "'"
    return F.expr(_keys_sql(literal)["lsb"])
