"""Spark settings for tests on small DataFrames."""

from __future__ import annotations

import pytest

from gridmart.session import overriding


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark):
    with overriding(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
