import pytest


@pytest.fixture
def many_partitions(spark):
    """Keep small tables in multiple shuffle partitions to exercise range partition boundaries."""
    overrides = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)
