"""Versions of the course list, and visits under the label of their time.

Each crawl repeats every course it finds. A course's history keeps only the
crawls that changed its name or label, each with the period in which it was
current, so that reports over past days can use the labels of those days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions.timefmt import day_text, epoch_zero_text, local_time_text
from visitlens.session import broadcast_if_small, checkpointed
from visitlens.settings import SITE, Site


def course_history(courses_with_time: DataFrame) -> DataFrame:
    """One row per version of a course: url, name, label, valid_from and valid_to.

    Of several lines in one crawl the smallest label, then name, counts. A
    version ends where the next one starts; the last has no end.
    """
    crawls = courses_with_time.groupBy("url", "crawled_at").agg(F.min(F.struct("label", "name")).alias("now"))
    in_time = Window.partitionBy("url").orderBy("crawled_at")
    changes = crawls.withColumn("before", F.lag("now").over(in_time)).where(~F.col("now").eqNullSafe(F.col("before")))
    return changes.select(
        "url", "now.name", "now.label", F.col("crawled_at").alias("valid_from"), F.lead("crawled_at").over(in_time).alias("valid_to")
    )


def lesson_label_periods(lessons: DataFrame, history: DataFrame, site: Site = SITE) -> DataFrame:
    """One row per lesson URL with every (label, first, end) of its courses.

    `first` and `end` are local times as visits carry them. Visits have whole
    seconds, so a version that starts within a second holds from the next on.
    """

    def local(time: str) -> F.Column:
        return local_time_text(F.ceil(F.unix_micros(time) / 1_000_000) * 1000, site.zone)

    pairs = lessons.select(F.col("video_url").alias("lesson_url"), "url").distinct()
    period = F.struct("label", local("valid_from").alias("first"), local("valid_to").alias("end"))
    return pairs.join(history, "url").groupBy("lesson_url").agg(F.collect_list(period).alias("periods"))


def label_visits_as_of(visits: DataFrame, lessons: DataFrame, history: DataFrame, site: Site = SITE) -> DataFrame:
    """Daily lesson visits by the label that each course had at that moment.

    A visit counts once for each course that lists its lesson and had a
    version at that time. The periods come as one row per lesson, so a visit
    meets one row and takes from it the labels that hold; visits are not
    shuffled as long as that table can be broadcast.
    """
    side, _ = broadcast_if_small(checkpointed(lesson_label_periods(lessons, history, site), "label_periods"))
    seen = visits.where(F.col("source_type").isin(*site.lesson_types) & (F.col("time") != epoch_zero_text(site.zone))).select("url", "time")
    joined = seen.join(side.withColumnRenamed("lesson_url", "url"), "url")
    current = F.filter("periods", lambda p: (p["first"] <= F.col("time")) & (p["end"].isNull() | (F.col("time") < p["end"])))
    labelled = joined.select(day_text("time").cast("date").alias("day"), F.explode(F.transform(current, lambda p: p["label"])).alias("label"))
    return labelled.groupBy("day", "label").agg(F.count(F.lit(1)).alias("times"))
