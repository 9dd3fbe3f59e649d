"""Plans over typed visits: the visit tables, their rejects and daily counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.functions.timefmt import day_text
from visitlens.operators import visits as ops
from visitlens.operators.fields import tokenized
from visitlens.operators.geo import ip_region as resolve_addresses
from visitlens.operators.reports import city_ranking, count_rows
from visitlens.plans.context import Analysis
from visitlens.session import lasting_path, work_path
from visitlens.sinks.files import write_day_partitions, write_table


def visits(spark: SparkSession, folder: str) -> DataFrame:
    """Typed visits of content lines with non-zero traffic, blanks included."""
    return Analysis.from_folder(spark, folder).visits()


def malformed_visits(spark: SparkSession, folder: str) -> DataFrame:
    run = Analysis.from_folder(spark, folder)
    return ops.malformed_visits(run.access_log, run.site)


def reject_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Short lines and lines whose visit is blanked, written to a quarantine table."""
    run = Analysis.from_folder(spark, folder)
    rejects = ops.reject_log_lines(run.access_log, run.site)
    out = work_path(spark, "quarantine", fresh=True)
    write_table(rejects, out)
    return spark.read.parquet(out)


def line_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    run = Analysis.from_folder(spark, folder)
    return ops.line_outcome_counts(run.access_log, run.site)


def ip_region(spark: SparkSession, folder: str) -> DataFrame:
    """City of every distinct address text in the log."""
    run = Analysis.from_folder(spark, folder)
    addresses = tokenized(run.access_log, run.site).select("ip")
    return resolve_addresses(addresses, run.segments)


def valid_visits(spark: SparkSession, folder: str) -> DataFrame:
    """The visits whose id and traffic could be read; the others are written as rejects, with a reason."""
    run = Analysis.from_folder(spark, folder)
    write_table(ops.rejected_visits(run.access_log, run.site), work_path(spark, "valid_visits", "rejects", fresh=True))
    return ops.visits(run.access_log, run.segments, run.site, keep_malformed=False)


def daily_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Day-keyed visits of the cleaned log; rejected rows are written beside them, with a reason."""
    daily = Analysis.from_folder(spark, folder).daily()
    write_table(daily.rejects, work_path(spark, "daily_visits", "rejects", fresh=True))
    return daily.rows


def store_daily_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Stores day-keyed visits partitioned by day and returns the stored rows.

    Each input folder has one store: loading it again replaces the days that
    the input holds by then and keeps the others. Rejected rows are stored
    beside them with their reason.
    """
    run = Analysis.from_folder(spark, folder)
    daily = run.daily()
    out = lasting_path(spark, "store_daily_visits", folder)
    write_day_partitions(daily.rows, f"{out}/visits")
    write_table(daily.rejects, f"{out}/rejects")
    return spark.read.schema(daily.rows.schema).parquet(f"{out}/visits").select(*ops.DAILY_COLUMNS)


def visits_by_day_city(spark: SparkSession, folder: str) -> DataFrame:
    daily = Analysis.from_folder(spark, folder).daily().rows
    return daily.groupBy("day", "city").agg(count_rows().alias("times"))


def traffic_by_day_type(spark: SparkSession, folder: str) -> DataFrame:
    daily = Analysis.from_folder(spark, folder).daily().rows
    return daily.groupBy("day", "cms_type").agg(
        count_rows().alias("visits"), F.sum("traffic").cast("long").alias("traffic")
    )


def city_ranking_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return city_ranking(visits_by_day_city(spark, folder)).select("day", "city", "times", "rank")


def _dated_visits(run: Analysis) -> DataFrame:
    v = run.visits()
    return v.filter(F.col("time") != "").withColumn("day", day_text("time"))


def unique_visitors_per_day(spark: SparkSession, folder: str) -> DataFrame:
    v = _dated_visits(Analysis.from_folder(spark, folder))
    return v.groupBy("day").agg(F.count_distinct("ip").alias("visitors"), count_rows().alias("visits"))


def geo_coverage(spark: SparkSession, folder: str) -> DataFrame:
    v = _dated_visits(Analysis.from_folder(spark, folder))
    counted = v.groupBy("day").agg(
        count_rows().alias("visits"), F.count(F.when(F.col("city") == "unknown", 1)).alias("unknown")
    )
    return counted.withColumn("unknown_share", F.col("unknown") / F.col("visits"))


def mobile_share_by_day(spark: SparkSession, folder: str) -> DataFrame:
    run = Analysis.from_folder(spark, folder)
    cleaned = run.cleaned().rows
    m1, m2 = run.site.mobile_prefixes
    mobile = F.col("url").startswith(m1) | F.col("url").startswith(m2)
    counted = cleaned.groupBy(day_text("time").alias("day")).agg(
        count_rows().alias("lines"), F.count(F.when(mobile, 1)).alias("mobile_lines")
    )
    return counted.withColumn("mobile_share", F.col("mobile_lines") / F.col("lines"))
