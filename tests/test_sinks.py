"""Report delivery to a database and stored tables, round trip.

The database is an embedded in-memory one, private to this test process.
"""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F
from visitlens.sinks.versioned import VersionedTable


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_versioned_table_keeps_last_good_version(spark, tmp_path):
    store = VersionedTable(spark, str(tmp_path / "store"))
    assert store.read() is None
    store.commit({"data": spark.createDataFrame([(1,)], "v long")})
    failing = spark.createDataFrame([("x",)], "s string").select(F.col("s").cast("int").alias("v"))
    failing = failing.select(F.assert_true(F.col("v").isNotNull()).alias("v"))
    with pytest.raises(Exception):
        store.commit({"data": failing})
    assert [r.v for r in store.read().collect()] == [1]
