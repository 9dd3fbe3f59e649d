"""Readers for the site's raw inputs.

Inputs come either as columnar tables in one folder (one `<name>.parquet`
per input) or as plain text files, the way the web nodes and the crawler
write them. Both give the same columns, so every operator works on either.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ACCESS_LOG = "access_log"
COURSE_LINES = "course_lines"
LESSON_LINES = "lesson_lines"
IP_RANGES = "ip_ranges"
PROFILE_LINES = "profile_lines"
IP_LABELS = "ip_labels"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_glob(folder: str, name: str) -> str:
    """A pattern matching exactly one table, file or folder.

    The streaming file source takes a folder or a pattern, never a single
    file; a one-character class turns the table's path into a pattern that
    matches only itself.
    """
    path = table_path(folder, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_text_log(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw log files as (log_file, line_no, received_at, line).

    `line_no` is null: numbering lines would send each file through one task,
    while a rejected line is found in its file by its text.
    """
    return spark.read.text(paths).select(
        F.input_file_name().alias("log_file"),
        F.lit(None).cast("long").alias("line_no"),
        F.lit(None).cast("timestamp").alias("received_at"),
        F.col("value").alias("line"),
    )


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Crawled catalog text files as (crawled_at, line); crawled_at is unknown."""
    return spark.read.text(paths).select(
        F.lit(None).cast("timestamp").alias("crawled_at"), F.col("value").alias("line")
    )


@dataclass
class Inputs:
    """The raw inputs of one analysis run."""

    access_log: DataFrame
    course_lines: DataFrame
    lesson_lines: DataFrame
    ip_ranges: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Inputs":
        return cls(
            access_log=read_table(spark, folder, ACCESS_LOG),
            course_lines=read_table(spark, folder, COURSE_LINES),
            lesson_lines=read_table(spark, folder, LESSON_LINES),
            ip_ranges=read_table(spark, folder, IP_RANGES),
        )

    @classmethod
    def from_text(
        cls,
        spark: SparkSession,
        log_paths: str | list[str],
        course_paths: str | list[str],
        lesson_paths: str | list[str],
        ip_ranges: DataFrame,
    ) -> "Inputs":
        return cls(
            access_log=read_text_log(spark, log_paths),
            course_lines=read_text_lines(spark, course_paths),
            lesson_lines=read_text_lines(spark, lesson_paths),
            ip_ranges=ip_ranges,
        )
