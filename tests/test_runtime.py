import pytest

from provenant.runtime import COMPILED_BYTES, METHOD_BYTES_CONF, compiled


def test_jobs_run_in_methods_that_the_jvm_compiles(spark):
    before = spark.conf.get(METHOD_BYTES_CONF)
    assert int(before) > COMPILED_BYTES
    with pytest.raises(ValueError), compiled(spark):
        assert int(spark.conf.get(METHOD_BYTES_CONF)) == COMPILED_BYTES
        raise ValueError
    assert spark.conf.get(METHOD_BYTES_CONF) == before
