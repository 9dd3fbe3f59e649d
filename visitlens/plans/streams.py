"""Streaming and incremental plans, run to completion over the available log.

Each plan processes every file that has arrived since its last run
(`availableNow`) and returns what the sink holds afterwards. Output and
checkpoint lie in the shared folder under the plan's name and the input
folder's, so a later call on the same folder resumes there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitlens.operators.sketches import rolling_visitors as visitors_of_periods
from visitlens.plans.context import Analysis
from visitlens.session import lasting_path
from visitlens.sinks.versioned import VersionedTable
from visitlens.sources.tables import ACCESS_LOG, table_glob
from visitlens.streaming import jobs


def _paths(spark: SparkSession, name: str, folder: str) -> tuple[str, str]:
    root = lasting_path(spark, name, folder)
    return f"{root}/out", f"{root}/checkpoint"


def _stream(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.log_stream(spark, table_glob(folder, ACCESS_LOG))


def streaming_clean_log(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = _paths(spark, "streaming_clean_log", folder)
    jobs.stream_clean_log(_stream(spark, folder), out, ck)
    return jobs.read_clean_log(spark, out)


def streaming_dedup_log(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = _paths(spark, "streaming_dedup_log", folder)
    jobs.stream_dedup_log(_stream(spark, folder), out, ck)
    return spark.read.parquet(out).select("log_file", "line_no", "received_at", "line")


def incremental_visits(spark: SparkSession, folder: str) -> DataFrame:
    run = Analysis.from_folder(spark, folder)
    out, ck = _paths(spark, "incremental_visits", folder)
    jobs.stream_visits(_stream(spark, folder), run.segments, out, ck, run.site)
    return spark.read.parquet(out).select(
        "log_file", "line_no", "url", "source_type", "source_id", "traffic", "ip", "city", "time", "minute"
    )


def streaming_minute_city(spark: SparkSession, folder: str) -> DataFrame:
    run = Analysis.from_folder(spark, folder)
    out, ck = _paths(spark, "streaming_minute_city", folder)
    store = VersionedTable(spark, out)
    jobs.stream_minute_city(_stream(spark, folder), run.segments, store, ck, run.site)
    return store.read().select("minute", "city", "times")


def streaming_label_city(spark: SparkSession, folder: str) -> DataFrame:
    run = Analysis.from_folder(spark, folder)
    out, ck = _paths(spark, "streaming_label_city", folder)
    store = VersionedTable(spark, out)
    jobs.stream_label_city(_stream(spark, folder), run.segments, run.menu, store, ck, run.site)
    return store.read().select("label", "city", "times")


def streaming_windowed_visits(spark: SparkSession, folder: str) -> DataFrame:
    run = Analysis.from_folder(spark, folder)
    out, ck = _paths(spark, "streaming_windowed_visits", folder)
    jobs.stream_windowed_visits(_stream(spark, folder), run.segments, out, ck, site=run.site)
    return jobs.read_windowed_visits(spark, out)


def streaming_sessions(spark: SparkSession, folder: str) -> DataFrame:
    run = Analysis.from_folder(spark, folder)
    out, ck = _paths(spark, "streaming_sessions", folder)
    jobs.stream_sessions(_stream(spark, folder), run.segments, out, ck, site=run.site)
    return spark.read.parquet(out)


def rolling_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct visitors of the last 7 and 28 days, from stored sketches that only new log files change."""
    out, ck = _paths(spark, "rolling_visitors", folder)
    store = VersionedTable(spark, out)
    jobs.stream_daily_visitors(_stream(spark, folder), store, ck)
    return visitors_of_periods(store.read())


def streaming_lesson_starts(spark: SparkSession, folder: str) -> DataFrame:
    """The first lesson that each visitor starts within half an hour of opening a course page."""
    run = Analysis.from_folder(spark, folder)
    out, ck = _paths(spark, "streaming_lesson_starts", folder)
    jobs.stream_lesson_starts(_stream(spark, folder), run.lessons.rows, out, ck, site=run.site)
    return jobs.read_lesson_starts(spark, out, run.site)
