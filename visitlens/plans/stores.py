"""Stored report tables maintained batch by batch.

The minute-city report is merged one log file at a time: each batch's
counts are added to the stored table by (minute, city), and the batch's
name is recorded in the same version, so a batch that comes again adds
nothing. Report and record change together or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.operators.visits import visits_with_source
from visitlens.plans.context import Analysis
from visitlens.session import lasting_path
from visitlens.sinks.versioned import VersionedTable

REPORT = "report"
APPLIED = "applied"


def merge_minute_city_batches(run: Analysis, store: VersionedTable, log_part: DataFrame) -> int | None:
    """Merges the not-yet-applied log files of `log_part` into the stored report.

    Returns the committed version, or None when every file was applied
    before. The lines of applied files are dropped before they are parsed.
    """
    spark = run.spark
    applied = store.read(APPLIED)
    current = store.read(REPORT)
    if applied is not None:
        log_part = log_part.join(applied.select("log_file"), "log_file", "left_anti")
    visits = visits_with_source(log_part, run.segments, run.site)
    per_file = visits.groupBy("log_file", "minute", "city").agg(F.count(F.lit(1)).alias("times"))
    per_file = per_file.persist()
    new_files = per_file.select("log_file").distinct()
    if new_files.limit(1).count() == 0:
        per_file.unpersist()
        return None
    increment = per_file.groupBy("minute", "city").agg(F.sum("times").alias("times"))
    merged = increment if current is None else current.unionByName(increment)
    report = merged.groupBy("minute", "city").agg(F.sum("times").cast("long").alias("times"))
    done = new_files if applied is None else applied.unionByName(new_files)
    version = store.commit({REPORT: report, APPLIED: done})
    per_file.unpersist()
    return version


def minute_city_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merges every new log file into the input's stored report; re-running a file adds nothing."""
    run = Analysis.from_folder(spark, folder)
    store = VersionedTable(spark, lasting_path(spark, "minute_city_upsert", folder))
    merge_minute_city_batches(run, store, run.access_log)
    return store.read(REPORT).select("minute", "city", "times")
