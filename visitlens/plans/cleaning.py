"""Plans over the raw log: scanning, field extraction, filters and conversions.

Each function takes a session and the folder holding the inputs and
returns the query's DataFrame; side outputs (quarantined lines, written
files) go under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitlens.operators import fields as ops
from visitlens.operators.dedup import dedup_lines
from visitlens.session import work_path
from visitlens.sinks.files import read_tab_separated, write_table, write_with_rejects
from visitlens.sources.tables import ACCESS_LOG, read_table


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ACCESS_LOG)


def scan_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every collected line as it arrived, with its file and line number."""
    return ops.scan_lines(_log(spark, folder))


def log_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Address, time, traffic and page URL of each full line.

    Short lines are written to the shared folder as rejects, with a reason.
    """
    parsed = ops.log_fields(_log(spark, folder))
    write_table(parsed.rejects, work_path(spark, "log_fields", "rejects", fresh=True))
    return parsed.rows


def nonzero_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return ops.nonzero_traffic(ops.log_fields(_log(spark, folder)).rows)


def content_urls(spark: SparkSession, folder: str) -> DataFrame:
    return ops.content_urls(ops.log_fields(_log(spark, folder)).rows)


def log_epoch_millis(spark: SparkSession, folder: str) -> DataFrame:
    fields = ops.log_fields(_log(spark, folder)).rows
    return ops.with_epoch_millis(fields).select("log_file", "line_no", "time", "epoch_ms")


def log_local_time(spark: SparkSession, folder: str) -> DataFrame:
    fields = ops.log_fields(_log(spark, folder)).rows
    timed = ops.with_local_time(ops.with_epoch_millis(fields))
    return timed.select("log_file", "line_no", "epoch_ms", "local_time")


def minute_of_day(spark: SparkSession, folder: str) -> DataFrame:
    fields = ops.log_fields(_log(spark, folder)).rows
    timed = ops.with_minute_of_day(ops.with_local_time(ops.with_epoch_millis(fields)))
    return timed.select("log_file", "line_no", "local_time", "minute")


def day_key(spark: SparkSession, folder: str) -> DataFrame:
    fields = ops.log_fields(_log(spark, folder)).rows
    timed = ops.with_day_key(ops.with_local_time(ops.with_epoch_millis(fields)))
    return timed.select("log_file", "line_no", "local_time", "day")


def url_resource(spark: SparkSession, folder: str) -> DataFrame:
    kept = ops.content_urls(ops.log_fields(_log(spark, folder)).rows)
    return ops.with_resource(kept).select("log_file", "line_no", "path", "source_type", "source_id", "ok")


def url_cms(spark: SparkSession, folder: str) -> DataFrame:
    kept = ops.content_urls(ops.log_fields(_log(spark, folder)).rows)
    return ops.with_cms(kept).select("log_file", "line_no", "url", "has_prefix", "cms_type", "cms_id")


def clean_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the cleaned log as tab-separated text and returns its rows.

    Short lines are written beside it as rejects with their reason, in the
    same pass over the log.
    """
    outcomes = ops.clean_outcomes(_log(spark, folder))
    out = work_path(spark, "clean_access_log", fresh=True)
    write_with_rejects(outcomes, out, ops.CLEANED_COLUMNS, ops.REJECT_COLUMNS)
    return read_tab_separated(spark, out, "time string, url string, traffic string, ip string")


def dedup_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (log_file, line_no), stored as a table and returned."""
    deduped = dedup_lines(_log(spark, folder))
    out = work_path(spark, "dedup_access_log", fresh=True)
    write_table(deduped, out)
    return spark.read.parquet(out)
