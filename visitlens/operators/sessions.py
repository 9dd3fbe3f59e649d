"""Visitor sessions and the navigation graph.

A session is a run of one address's visits with no gap over thirty minutes.
Ordering every visit of an address in one task would put a busy shared
gateway's traffic in a single partition, so the work is split by time:
visits are first counted per (address, second, URL), which collapses hot
addresses map-side, and those counts are summarised per active second and
per active minute. A gap of more than thirty minutes can only fall between
two active minutes, so session breaks are found by ordering an address's
active minutes (at most 1,440 a day, however busy the address), and every
second inherits the session of its minute. Page moves inside a second
follow from URL order; moves between seconds link the last URL of one
active second to the first URL of the next, found within a minute or
between consecutive active minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions.timefmt import epoch_zero_text, wall_seconds
from visitlens.session import checkpointed
from visitlens.settings import SITE, Site

SESSION_GAP_SECONDS = 30 * 60


def session_rows(visits: DataFrame, site: Site = SITE) -> DataFrame:
    """Visits with a readable time, as (ip, secs, time, url)."""
    readable = visits.filter((F.col("time") != "") & (F.col("time") != epoch_zero_text(site.zone)))
    return readable.select("ip", wall_seconds("time").alias("secs"), "time", "url")


def _per_url_second(rows: DataFrame) -> DataFrame:
    return rows.groupBy("ip", "secs", "url").agg(F.count(F.lit(1)).alias("n"), F.min("time").alias("time"))


def _per_second(per_url: DataFrame, gap: int) -> DataFrame:
    """One row per active (ip, second): its session's start and the URL moved from.

    `starts` marks the first second of a session; `prev_secs` and
    `prev_last_url` are the previous active second of the address and its last
    URL, whether in the same minute or in the previous active minute.
    """
    if gap < 60:
        raise ValueError("session gap must be at least one minute")
    seconds = per_url.groupBy("ip", "secs").agg(
        F.sum("n").alias("n"), F.min("url").alias("first_url"), F.max("url").alias("last_url")
    ).withColumn("minute", F.floor(F.col("secs") / 60))
    minutes = seconds.groupBy("ip", "minute").agg(
        F.min("secs").alias("first_sec"),
        F.max("secs").alias("last_sec"),
        F.max_by("last_url", "secs").alias("minute_last_url"),
    )
    by_minute = Window.partitionBy("ip").orderBy("minute")
    prev_sec = F.lag("last_sec").over(by_minute)
    opens = prev_sec.isNull() | ((F.col("first_sec") - prev_sec) > gap)
    running = by_minute.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    minutes = (
        minutes.withColumn("opens", opens)
        .withColumn("prev_minute_secs", prev_sec)
        .withColumn("prev_minute_url", F.lag("minute_last_url").over(by_minute))
        .withColumn("start_secs", F.max(F.when(F.col("opens"), F.col("first_sec"))).over(running))
        .select("ip", "minute", "first_sec", "opens", "prev_minute_secs", "prev_minute_url", "start_secs")
    )
    in_minute = Window.partitionBy("ip", "minute").orderBy("secs")
    seconds = seconds.withColumn("prev_second_url", F.lag("last_url").over(in_minute)).withColumn("prev_second", F.lag("secs").over(in_minute))
    joined = seconds.join(minutes, ["ip", "minute"])
    first_of_minute = F.col("secs") == F.col("first_sec")
    return joined.select(
        "ip",
        "secs",
        "first_url",
        "start_secs",
        (first_of_minute & F.col("opens")).alias("starts"),
        F.when(first_of_minute, F.col("prev_minute_secs")).otherwise(F.col("prev_second")).alias("prev_secs"),
        F.when(first_of_minute, F.col("prev_minute_url")).otherwise(F.col("prev_second_url")).alias("prev_last_url"),
    )


def session_seconds(visits: DataFrame, site: Site = SITE, gap: int = SESSION_GAP_SECONDS) -> tuple[DataFrame, DataFrame]:
    """Visits per (ip, secs, url), and each active second with its session and the second before."""
    per_url = checkpointed(_per_url_second(session_rows(visits, site)), "session_seconds")
    return per_url, checkpointed(_per_second(per_url, gap).select("ip", "secs", "start_secs", "starts", "prev_secs"), "active_seconds")


def visitor_sessions(visits: DataFrame, site: Site = SITE, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per session: first and last time, visits and distinct URLs."""
    per_url = checkpointed(_per_url_second(session_rows(visits, site)), "session_seconds")
    mapping = _per_second(per_url, gap).select("ip", "secs", "start_secs")
    joined = per_url.join(mapping, ["ip", "secs"])
    return joined.groupBy("ip", "start_secs").agg(
        F.min("time").alias("session_start"),
        F.max("time").alias("session_end"),
        F.sum("n").cast("long").alias("visits"),
        F.count_distinct("url").alias("distinct_urls"),
        F.max("secs").alias("end_secs"),
    )


def session_summary_by_day(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy(F.substring("session_start", 1, 10).alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("visits").alias("avg_visits"),
        F.avg(F.col("end_secs") - F.col("start_secs")).alias("avg_seconds"),
    )


def page_transitions(visits: DataFrame, site: Site = SITE, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Moves between consecutive pages within sessions, counted per (from, to)."""
    per_url = checkpointed(_per_url_second(session_rows(visits, site)), "session_seconds")
    repeats = per_url.filter(F.col("n") > 1).select(
        F.col("url").alias("from_url"), F.col("url").alias("to_url"), (F.col("n") - 1).alias("moves")
    )
    in_second = Window.partitionBy("ip", "secs").orderBy("url")
    within = (
        per_url.select(F.col("url").alias("from_url"), F.lead("url").over(in_second).alias("to_url"))
        .filter(F.col("to_url").isNotNull())
        .withColumn("moves", F.lit(1).cast("long"))
    )
    seconds = _per_second(per_url, gap)
    across = seconds.filter(~F.col("starts")).select(
        F.col("prev_last_url").alias("from_url"), F.col("first_url").alias("to_url"), F.lit(1).cast("long").alias("moves")
    )
    return (
        repeats.unionByName(within)
        .unionByName(across)
        .groupBy("from_url", "to_url")
        .agg(F.sum("moves").cast("long").alias("transitions"))
    )
