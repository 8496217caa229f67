"""Spark settings for the corpus tests."""

import pytest

# The operators run many short stages, so planning takes longer than execution on small datasets.
_SMALL_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture(scope="package", autouse=True)
def few_rows_settings(spark):
    original_settings = {name: spark.conf.get(name) for name in _SMALL_DATA_SETTINGS}
    for name, value in _SMALL_DATA_SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)
