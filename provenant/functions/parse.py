"""Scalar parsing rules shared by the normalisation jobs, as column expressions.

The log producers read numbers with Java's ``Integer.parseInt`` /
``Long.parseLong``: an optional sign and decimal digits, nothing else (no
spaces, no thousands separators), within range. Spark's casts are more
forgiving (they trim white space), so every numeric read goes through a
pattern check first and ``try_cast`` second.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TEXT = r"^[+-]?[0-9]+$"
_I32_MIN, _I32_MAX = -(1 << 31), (1 << 31) - 1

IPV4_TYPE = "struct<address:int,address_1:int,address_2:int,address_3:int>"


def parse_long(text: Column) -> Column:
    """A strict decimal integer within the signed 64-bit range, else null."""
    return F.when(text.rlike(_INT_TEXT), text.try_cast("bigint"))


def parse_int(text: Column) -> Column:
    """A strict decimal integer within the signed 32-bit range, else null."""
    v = text.try_cast("bigint")
    return F.when(text.rlike(_INT_TEXT) & v.between(_I32_MIN, _I32_MAX), v.cast("int"))


def wrap_int32(x: Column) -> Column:
    """Two's-complement wrap of a bigint into the int range (Java int overflow)."""
    return (F.pmod(x + F.lit(1 << 31), F.lit(1 << 32)) - F.lit(1 << 31)).cast("int")


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _int_sql(text: str) -> str:
    """SQL for :func:`parse_int` of a SQL text expression."""
    return (
        f"CASE WHEN {text} RLIKE '{_INT_TEXT}' AND try_cast({text} AS BIGINT) BETWEEN {_I32_MIN} AND {_I32_MAX} "
        f"THEN cast(try_cast({text} AS BIGINT) AS INT) END"
    )


def _address_sql(name: str) -> str:
    """The address text with the host alias applied: ``localhost`` means 127.0.0.1."""
    a = _quoted(name)
    return f"(CASE WHEN {a} = 'localhost' THEN '127.0.0.1' ELSE {a} END)"


def _usable_sql(name: str) -> str:
    a = _address_sql(name)
    return f"coalesce(instr({a}, '.') > 0 AND instr({a}, '/') = 0, false)"


def address_usable(name: str) -> Column:
    """An address is usable when present, dotted and not a CIDR or path form."""
    return F.expr(_usable_sql(name))


def ipv4_struct(name: str) -> Column:
    """The first four dot-separated integers of a usable address, no range check.

    Null when the address is unusable or any of the four parts is not an
    integer (too few parts, IPv6, mapped forms, empty parts).
    """
    parts = f"transform(split({_address_sql(name)}, r'\\.'), part -> {_int_sql('part')})"
    nums = [f"get(nums, {i})" for i in range(4)]
    ok = " AND ".join(f"{n} IS NOT NULL" for n in nums)
    fields = ", ".join(f"'{k}', {n}" for k, n in zip(("address", "address_1", "address_2", "address_3"), nums))
    # As the argument of a lambda, the parts are read once, not once per use.
    read = f"get(transform(array({parts}), nums -> CASE WHEN {ok} THEN named_struct({fields}) END), 0)"
    return F.expr(f"CASE WHEN {_usable_sql(name)} THEN {read} END")


def grouped_port(name: str) -> Column:
    """Fold a port written with thousands separators in base 1000.

    ``"49,152"`` is 49152 and ``"1,2"`` is 1002. Trailing separators are
    ignored, as ``String.split`` drops trailing empty groups; a text of only
    separators folds to 0; any other empty or non-integer group, or a null,
    gives null. Overflow wraps like Java int arithmetic.
    """
    port = _quoted(name)
    trimmed = f"regexp_replace({port}, ',+$', '')"
    groups = f"split({trimmed}, ',')"
    all_ok = f"forall({groups}, g -> g RLIKE '{_INT_TEXT}' AND try_cast(g AS BIGINT) BETWEEN {_I32_MIN} AND {_I32_MAX})"
    folded = (
        f"cast(aggregate({groups}, 0L, (acc, g) -> "
        f"pmod(acc * 1000 + cast(g AS BIGINT) + {1 << 31}, {1 << 32}) - {1 << 31}) AS INT)"
    )
    return F.expr(
        f"CASE WHEN {port} IS NULL THEN CAST(NULL AS INT) "
        f"WHEN {trimmed} = '' AND {port} != '' THEN 0 "
        f"WHEN {all_ok} THEN {folded} END"
    )


def digits_address_number(addr: Column) -> Column:
    """The lossy address number of the sysdig dialect.

    All dots removed, read as a signed 64-bit decimal integer, then taken
    modulo 200,000,000 with the sign of the dividend. Null when the text is
    not an integer (IPv6, empty, names).
    """
    digits = F.replace(addr, F.lit("."), F.lit(""))
    return (parse_long(digits) % F.lit(200000000)).cast("int")


def floor_div(x: Column, n: int) -> Column:
    """Exact ``floor(x / n)`` for integral ``x`` (no floating-point rounding)."""
    return ((x - F.pmod(x, F.lit(n))) / F.lit(n)).cast("bigint")
