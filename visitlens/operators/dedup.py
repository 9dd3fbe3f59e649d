"""Removing lines the collector delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_lines(access_log: DataFrame) -> DataFrame:
    """One row per (log_file, line_no): the earliest received, then the smallest line.

    A plain aggregation, so repeated keys combine map-side before the
    shuffle and no key's copies ever sit in one task together.
    """
    first = F.min(F.struct("received_at", "line"))
    return (
        access_log.groupBy("log_file", "line_no")
        .agg(first.alias("f"))
        .select("log_file", "line_no", F.col("f.received_at").alias("received_at"), F.col("f.line").alias("line"))
    )
