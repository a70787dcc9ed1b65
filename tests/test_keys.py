"""Vertex ids: version-3 name UUID fragments, checked against known vectors."""

import pytest

from provenant.functions.keys import name_uuid_keys, uuid_low64, with_name_keys

# (input, msb, lsb, low32, hash32) as java.util.UUID.nameUUIDFromBytes gives them.
VECTORS = [
    ("127.0.0.1", -781244460614995671, -5536012476634842922, -905135914, -297410999),
    ("192.168.0.74", 7269928181799074771, -6080438861631389569, 637206655, 137966487),
    ("bash", -3065591545621628831, -5108655058172719511, -1717776791, -1254470663),
    ("cmd", -2306112940901319540, -7329213936779287470, -1620204462, 2071917664),
    ("/etc/passwd", -4249555832962336776, -7810604898510657903, 660121233, 1523724847),
    ("文件", 3029874993565940051, -6896712656663456768, 228742144, 1991368306),
    ("00000000-0000-0000-0000-0000000000a1", 6128110106378909218, -5925491526247909132, -93849356, 1905969571),
    ("00000000-0000-0000-0000-0000000000a2", 2197977722842856105, -6458060738674172248, 1970134696, 1070102255),
    ("00000000-0000-0000-0000-0000000000f1", -1208034945405665598, -7693574696155903189, 2125564715, 509700580),
]


def _python_keys(s: str):
    """The same keys computed with the standard library, as a second opinion."""
    import hashlib

    b = bytearray(hashlib.md5(s.encode("utf-8")).digest())
    b[6] = (b[6] & 0x0F) | 0x30
    b[8] = (b[8] & 0x3F) | 0x80
    msb = int.from_bytes(b[:8], "big", signed=True)
    lsb = int.from_bytes(b[8:], "big", signed=True)
    words = [int.from_bytes(b[i:i + 4], "big") for i in range(0, 16, 4)]
    x = words[0] ^ words[1] ^ words[2] ^ words[3]

    def signed(v: int) -> int:
        return v - (1 << 32) if v >= 1 << 31 else v

    return msb, lsb, signed(words[3]), signed(x)


def test_name_uuid_keys_match_vectors(spark):
    df = spark.createDataFrame([(v[0],) for v in VECTORS], "s string")
    rows = df.select("s", name_uuid_keys("s").alias("k")).collect()
    got = {r["s"]: (r["k"]["msb"], r["k"]["lsb"], r["k"]["low32"], r["k"]["hash32"]) for r in rows}
    for s, *want in VECTORS:
        assert got[s] == tuple(want), s
        assert _python_keys(s) == tuple(want), s


@pytest.mark.parametrize("text", ["", "a", "x" * 5000, "Ünïcødé/路径/путь", "C:\\Windows\\a.dll"])
def test_name_uuid_keys_match_python_for_odd_strings(spark, text):
    row = spark.createDataFrame([(text,)], "s string").select(name_uuid_keys("s").alias("k")).first()
    assert (row["k"]["msb"], row["k"]["lsb"], row["k"]["low32"], row["k"]["hash32"]) == _python_keys(text)


def test_cdm_host_id_is_low_64_bits_unhashed(spark):
    df = spark.createDataFrame(
        [("11111111-2222-3333-8444-555555555555",), ("not-a-uuid",), (None,)], "s string"
    )
    got = [r[0] for r in df.select(uuid_low64("s")).collect()]
    assert got == [-8915907537294502571, None, None]


def test_keys_as_columns_equal_those_of_the_struct(spark):
    df = spark.createDataFrame([("bash",), ("",), (None,), ("caf\u00e9 -l",)], "s string")
    for r in with_name_keys(df.withColumn("k", name_uuid_keys("s")), "s").collect():
        assert (r["s_lsb"], r["s_hash32"]) == (r["k"]["lsb"], r["k"]["hash32"])
