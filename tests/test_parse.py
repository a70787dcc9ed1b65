"""Number, address and port rules shared by the dialects."""

from pyspark.sql import functions as F

from provenant.functions.parse import digits_address_number, grouped_port, ipv4_struct, parse_int


def _one(spark, expr, values, ddl="v string", by_name=False):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr("v" if by_name else F.col("v"))).collect()]


def test_parse_int_is_strict(spark):
    got = _one(spark, parse_int, ["12", "-7", "+3", " 4", "1,2", "", None, "2147483648", "-2147483648"])
    assert got == [12, -7, 3, None, None, None, None, None, -2147483648]


def test_grouped_port_folds_base_1000(spark):
    got = _one(spark, grouped_port, ["49,152", "1,2", "80", "80,", ",", "a,1", None, "1,,2", ""], by_name=True)
    assert got == [49152, 1002, 80, 80, 0, None, None, None, None]


def test_ipv4_struct_rules(spark):
    got = _one(spark, ipv4_struct, ["localhost", "10.0.0.9", "NA", "fe80::1", "::ffff:1.2.3.4", "1.2.3", "1.2.3.4.5",
                                    "300.1.1.1", "10.0.0.0/8", None], by_name=True)
    as_tuple = [None if g is None else tuple(g) for g in got]
    assert as_tuple == [
        (127, 0, 0, 1), (10, 0, 0, 9), None, None, None, None, (1, 2, 3, 4), (300, 1, 1, 1), None, None,
    ]


def test_sysdig_address_number_is_lossy(spark):
    got = _one(spark, digits_address_number, ["10.0.0.1", "203.100.113.200", "1.11.1.1", "11.1.1.1", "::1", ""])
    assert got == [10001, 100113200, 11111, 11111, None, None]


def test_ipv4_struct_splits_the_address_once(spark):
    read = spark.range(1).selectExpr("string(id) AS v").select(ipv4_struct("v").alias("ip"))
    plan = read._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") + plan.count("split_part(") + plan.count("splitsql(") == 1
