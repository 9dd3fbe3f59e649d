"""Data-quality views of the collected log: late lines, per-file audit, heavy senders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions.timefmt import local_time_text, log_epoch_millis
from visitlens.operators.fields import tokenized
from visitlens.settings import SITE, Site

LATE_AFTER_SECONDS = 600


def _delay_micros() -> F.Column:
    return F.unix_micros("received_at") - F.col("epoch_ms") * F.lit(1000)


def late_lines(access_log: DataFrame, site: Site = SITE, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Lines received more than `late_after` seconds after the time they record."""
    tok = tokenized(access_log, site).filter(~F.col("short"))
    timed = tok.withColumn("epoch_ms", log_epoch_millis("time"))
    late = timed.filter((F.col("epoch_ms") != 0) & (_delay_micros() > F.lit(late_after * 1_000_000)))
    return late.select(
        "log_file",
        "line_no",
        F.timestamp_millis("epoch_ms").alias("event_time"),
        "received_at",
        F.floor(_delay_micros() / F.lit(1_000_000)).cast("long").alias("delay_seconds"),
    )


def ingest_audit(access_log: DataFrame, site: Site = SITE, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per log file: rows, distinct line numbers, repeats, short and late lines, arrival span."""
    tok = tokenized(access_log, site)
    epoch = F.when(~F.col("short"), log_epoch_millis("time"))
    timed = tok.withColumn("epoch_ms", epoch)
    is_late = (~F.col("short")) & (F.col("epoch_ms") != 0) & (_delay_micros() > F.lit(late_after * 1_000_000))
    return (
        timed.groupBy("log_file")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("line_no").alias("distinct_lines"),
            F.count(F.when(F.col("short"), 1)).alias("short_lines"),
            F.count(F.when(is_late, 1)).alias("late_lines"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .select(
            "log_file",
            "rows",
            "distinct_lines",
            (F.col("rows") - F.col("distinct_lines")).alias("repeated"),
            "short_lines",
            "late_lines",
            "first_received",
            "last_received",
        )
    )


def top_senders(access_log: DataFrame, n: int = 20, site: Site = SITE) -> DataFrame:
    """The n addresses with most full log lines, ties to the smaller address.

    Ordering with a limit plans as a per-partition top-n merged once, so no
    task ever holds every address.
    """
    fields = tokenized(access_log, site).filter(~F.col("short"))
    counts = fields.groupBy("ip").agg(F.count(F.lit(1)).alias("lines"))
    top = counts.orderBy(F.col("lines").desc(), F.col("ip").asc()).limit(n)
    w = Window.orderBy(F.col("lines").desc(), F.col("ip").asc())
    return top.select(F.row_number().over(w).cast("long").alias("rank"), "ip", "lines")


def burst_senders(access_log: DataFrame, threshold: int = 30, site: Site = SITE) -> DataFrame:
    """Addresses with more than `threshold` lines in one local clock minute."""
    fields = tokenized(access_log, site).filter(~F.col("short"))
    timed = fields.withColumn("epoch_ms", log_epoch_millis("time")).filter(F.col("epoch_ms") != 0)
    minute = F.substring(local_time_text("epoch_ms", site.zone), 1, 16)
    return (
        timed.groupBy("ip", minute.alias("minute"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .filter(F.col("lines") > threshold)
    )


def status_by_day(access_log: DataFrame, site: Site = SITE) -> DataFrame:
    """Full log lines per local day and HTTP status class (`2xx`, `4xx`, ... or `other`).

    Lines with an unreadable time fall on their epoch-zero day, as in the
    other day-keyed views.
    """
    fields = tokenized(access_log, site).filter(~F.col("short"))
    status = F.col("status")
    status_class = F.when(status.rlike(r"^[1-5][0-9][0-9]$"), F.concat(F.substring(status, 1, 1), F.lit("xx"))).otherwise(
        F.lit("other")
    )
    day = F.substring(local_time_text(log_epoch_millis("time"), site.zone), 1, 10)
    return fields.groupBy(day.alias("day"), status_class.alias("status_class")).agg(F.count(F.lit(1)).alias("lines"))
