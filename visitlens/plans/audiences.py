"""Plans about how visitors take to courses, and about the course list's past."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.functions.timefmt import day_text
from visitlens.operators import audiences as ops
from visitlens.operators import history
from visitlens.operators.catalog import course_catalog
from visitlens.plans.context import Analysis
from visitlens.session import checkpointed


def related_courses(spark: SparkSession, folder: str) -> DataFrame:
    """The ten courses whose visitors overlap most with each course's own."""
    run = Analysis.from_folder(spark, folder)
    return ops.related_courses(checkpointed(ops.course_sets(run.visits(), run.menu, run.site), "course_sets"))


def course_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per course, how many opened its page, then watched a video, then tried a code lesson."""
    run = Analysis.from_folder(spark, folder)
    return ops.course_funnel(run.visits(), run.courses.rows, run.lessons.rows, run.site)


def visitor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each day's new visitors come back on later days."""
    run = Analysis.from_folder(spark, folder)
    return ops.visitor_retention(run.visits(), run.site)


def course_completion(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each course its learners have covered."""
    run = Analysis.from_folder(spark, folder)
    return ops.course_completion(run.visits(), run.courses.rows, run.lessons.rows, run.site)


def _course_history(run: Analysis) -> DataFrame:
    return history.course_history(course_catalog(run.inputs.course_lines, keep_crawl_time=True).rows)


def course_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each course's name and label, with the period in which it was current."""
    return _course_history(Analysis.from_folder(spark, folder))


def label_visits_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Daily lesson visits under the label that each course had at the time."""
    run = Analysis.from_folder(spark, folder)
    return history.label_visits_as_of(run.visits(), run.lessons.rows, _course_history(run), run.site)


def course_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Ten new courses for each visitor, learned from all days but the last.

    The last day stays out, so that what visitors did on it can test the suggestions.
    """
    run = Analysis.from_folder(spark, folder)
    timed = checkpointed(ops.readable_times(run.visits(), run.site).select("ip", "url", "source_type", "time"), "timed_visits")
    lessons = timed.join(run.menu.select(F.col("lesson_url").alias("url")).distinct(), "url", "left_semi").where(F.col("source_type").isin(*run.site.lesson_types))
    last = lessons.agg(F.max(day_text("time"))).first()[0]
    return ops.course_suggestions(timed.where(day_text("time") < F.lit(last)), run.menu, run.site)
