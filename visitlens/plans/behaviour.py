"""Plans about visitors: sessions, navigation, heavy senders, sketches and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.functions.timefmt import day_text
from visitlens.operators import alarms, audit, session_use, sessions, sketches
from visitlens.operators.pagerank import page_rank as rank_pages
from visitlens.plans.context import Analysis
from visitlens.session import checkpointed
from visitlens.sources.profiles import REPEATED_KEYS, profiles_from_lines
from visitlens.sources.tables import PROFILE_LINES, read_table


def visitor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    run = Analysis.from_folder(spark, folder)
    return sessions.visitor_sessions(run.visits(), run.site).select(
        "ip", "session_start", "session_end", "visits", "distinct_urls"
    )


def session_summary_by_day(spark: SparkSession, folder: str) -> DataFrame:
    run = Analysis.from_folder(spark, folder)
    return sessions.session_summary_by_day(sessions.visitor_sessions(run.visits(), run.site))


def concurrent_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors on the site in each minute, by their sessions."""
    run = Analysis.from_folder(spark, folder)
    return session_use.concurrent_visitors(sessions.visitor_sessions(run.visits(), run.site))


def video_watch_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per video, how long visitors stayed before their next page, and how many to its end."""
    run = Analysis.from_folder(spark, folder)
    return session_use.video_watch_time(run.visits(), run.lessons.rows, run.site)


def frequent_course_paths(spark: SparkSession, folder: str) -> DataFrame:
    """The orders in which visitors often move from course to course within a session."""
    run = Analysis.from_folder(spark, folder)
    return session_use.frequent_course_paths(session_use.course_sequences(run.visits(), run.lessons.rows, run.site))


def visit_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Each minute's visits against the same minute on earlier days, with alarms."""
    run = Analysis.from_folder(spark, folder)
    return alarms.visit_anomalies(run.visits(), run.site)


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    run = Analysis.from_folder(spark, folder)
    return sessions.page_transitions(run.visits(), run.site)


def page_rank(spark: SparkSession, folder: str) -> DataFrame:
    run = Analysis.from_folder(spark, folder)
    moves = checkpointed(sessions.page_transitions(run.visits(), run.site), "page_moves")
    return rank_pages(moves)


def top_ips(spark: SparkSession, folder: str) -> DataFrame:
    run = Analysis.from_folder(spark, folder)
    return audit.top_senders(run.access_log, 20, run.site)


def burst_ips(spark: SparkSession, folder: str) -> DataFrame:
    run = Analysis.from_folder(spark, folder)
    return audit.burst_senders(run.access_log, 30, run.site)


def late_lines(spark: SparkSession, folder: str) -> DataFrame:
    run = Analysis.from_folder(spark, folder)
    return audit.late_lines(run.access_log, run.site)


def ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    run = Analysis.from_folder(spark, folder)
    return audit.ingest_audit(run.access_log, run.site)


def status_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily log lines per HTTP status class, a health view of the web nodes."""
    run = Analysis.from_folder(spark, folder)
    return audit.status_by_day(run.access_log, run.site)


def _dated_visits(run: Analysis) -> DataFrame:
    return run.visits().filter(F.col("time") != "").withColumn("day", day_text("time"))


def approx_unique_visitors_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_visitors_per_day(_dated_visits(Analysis.from_folder(spark, folder)))


def approx_unique_visitors_per_label(spark: SparkSession, folder: str) -> DataFrame:
    run = Analysis.from_folder(spark, folder)
    return sketches.approx_visitors_per_label(run.visits(), run.menu, run.site)


def traffic_quantiles_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.traffic_quantiles(_dated_visits(Analysis.from_folder(spark, folder)))


def heavy_hitter_urls(spark: SparkSession, folder: str) -> DataFrame:
    visits = _dated_visits(Analysis.from_folder(spark, folder)).select("url")
    return sketches.heavy_hitters(visits, "url", 0.005).select("url", "times_estimate")


def profile_json_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Learner profiles read as JSON lines with an inferred schema.

    Of a key that an object holds twice the last value counts, unless the
    session forbids such objects; they then come back as corrupt records.
    """
    if spark.conf.get(REPEATED_KEYS, None) is None:
        spark.conf.set(REPEATED_KEYS, "true")
    return profiles_from_lines(read_table(spark, folder, PROFILE_LINES))
