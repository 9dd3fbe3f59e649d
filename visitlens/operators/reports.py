"""Visit-count reports.

Catalog reports count lesson visits once per matching menu row. Rather than
joining every visit row to the menu and counting afterwards, visits are
first counted by lesson URL and the report's visit-side keys (a partial
aggregate that collapses hot lessons and hot addresses map-side); only
those counts meet the menu, and the products are summed. The result equals
counting the row-level join, at a fraction of the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.session import broadcast_if_small, checkpointed
from visitlens.settings import SITE, Site

def count_rows() -> Column:
    return F.count(F.lit(1))


def minute_city(visits: DataFrame) -> DataFrame:
    """Visits by minute of day and city, blank rows included."""
    return visits.groupBy("minute", "city").agg(count_rows().alias("times"))


def lesson_url_counts(
    visits: DataFrame, visit_keys: Sequence[str | Column], site: Site = SITE, types: Sequence[str] | None = None
) -> DataFrame:
    """Lesson-type visits counted by URL and the given visit-side keys."""
    wanted = tuple(types) if types is not None else site.lesson_types
    return (
        visits.filter(F.col("source_type").isin(*wanted))
        .groupBy("url", *visit_keys)
        .agg(count_rows().alias("n"))
    )


def catalog_counts(
    counts: DataFrame, menu: DataFrame, menu_keys: Sequence[str], visit_keys: Sequence[str]
) -> DataFrame:
    """Joins URL-level counts to the menu and sums them by the report keys."""
    side, _ = broadcast_if_small(menu)
    side = side.select(F.col("lesson_url").alias("url"), *menu_keys)
    return (
        counts.join(side, "url", "inner")
        .groupBy(*menu_keys, *visit_keys)
        .agg(F.sum("n").cast("long").alias("times"))
    )


def label_city(visits: DataFrame, menu: DataFrame, site: Site = SITE) -> DataFrame:
    counts = lesson_url_counts(visits, ["city"], site)
    return catalog_counts(counts, menu, ["label"], ["city"]).select("label", "city", "times")


def label_minute(visits: DataFrame, menu: DataFrame, site: Site = SITE) -> DataFrame:
    counts = lesson_url_counts(visits, ["minute"], site)
    return catalog_counts(counts, menu, ["label"], ["minute"]).select("label", "minute", "times")


def hourly_label(visits: DataFrame, menu: DataFrame, site: Site = SITE) -> DataFrame:
    counts = lesson_url_counts(visits, [(F.col("minute") / 60).cast("long").alias("hour")], site)
    return catalog_counts(counts, menu, ["label"], ["hour"]).select("label", "hour", "times")


def top_n_within(df: DataFrame, group: str, order: Sequence[Column], n: int) -> DataFrame:
    """The first n rows of each group under a total order, ranked 1..n."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("long")).filter(F.col("rank") <= n)


def top_videos_per_minute(visits: DataFrame, menu: DataFrame, n: int = 3) -> DataFrame:
    """The n most visited catalogued videos of each minute of day; ties to the smaller URL."""
    counts = lesson_url_counts(visits, ["minute"], types=("video",))
    side, _ = broadcast_if_small(menu.groupBy("lesson_url").agg(count_rows().alias("pairs")))
    per_url = counts.join(side.withColumnRenamed("lesson_url", "url"), "url", "inner").select(
        "minute", "url", (F.col("n") * F.col("pairs")).alias("times")
    )
    ranked = top_n_within(per_url, "minute", [F.col("times").desc(), F.col("url").asc()], n)
    return ranked.select("minute", "url", "times", "rank")


def top_courses_per_day(visits: DataFrame, menu: DataFrame, n: int = 5, site: Site = SITE) -> DataFrame:
    """The n courses with most lesson visits on each local day; ties to the smaller URL."""
    counts = lesson_url_counts(visits, [F.substring("time", 1, 10).alias("day")], site)
    per_course = catalog_counts(counts, menu, ["course_url"], ["day"])
    ranked = top_n_within(per_course, "day", [F.col("times").desc(), F.col("course_url").asc()], n)
    return ranked.select("day", "course_url", "times", "rank")


def label_share_by_city(label_city_counts: DataFrame) -> DataFrame:
    """Each label's share of its city's lesson visits."""
    totals = label_city_counts.groupBy("city").agg(F.sum("times").alias("city_times"))
    return label_city_counts.join(totals, "city").select(
        "label", "city", "times", (F.col("times") / F.col("city_times")).alias("share")
    )


def label_city_rollup(visits: DataFrame, menu: DataFrame, site: Site = SITE) -> DataFrame:
    """Label-city counts with per-label subtotals and a grand total, which is 0 without visits."""
    base = checkpointed(label_city(visits, menu, site), "label_city")
    text = F.lit(None).cast("string")
    labels = base.groupBy("label").agg(F.sum("times").alias("times"))
    total = base.agg(F.coalesce(F.sum("times"), F.lit(0)).alias("times"))
    return (
        base.select(F.lit("label_city").alias("level"), "label", "city", "times")
        .unionByName(labels.select(F.lit("label").alias("level"), "label", text.alias("city"), "times"))
        .unionByName(total.select(F.lit("all").alias("level"), text.alias("label"), text.alias("city"), "times"))
    )


def label_daily_trend(visits: DataFrame, menu: DataFrame, site: Site = SITE) -> DataFrame:
    """Daily lesson visits per label with the previous calendar day's count."""
    counts = lesson_url_counts(visits, [F.substring("time", 1, 10).alias("day_text")], site)
    daily = catalog_counts(counts, menu, ["label"], ["day_text"]).select(
        F.to_date("day_text", "yyyy-MM-dd").alias("day"), "label", "times"
    )
    daily = checkpointed(daily, "label_days")
    prev = daily.select(F.date_add("day", 1).alias("day"), "label", F.col("times").alias("prev_times"))
    joined = daily.join(prev, ["day", "label"], "left")
    prev_times = F.coalesce(F.col("prev_times"), F.lit(0)).cast("long")
    return joined.select("day", "label", "times", prev_times.alias("prev_times"), (F.col("times") - prev_times).alias("change"))


def course_reach(visits: DataFrame, menu: DataFrame, site: Site = SITE) -> DataFrame:
    """Distinct addresses and visits per course over its lesson visits."""
    counts = lesson_url_counts(visits, ["ip"], site)
    side, _ = broadcast_if_small(menu)
    joined = counts.join(side.select(F.col("lesson_url").alias("url"), "course_url"), "url")
    return joined.groupBy("course_url").agg(
        F.count_distinct("ip").alias("visitors"), F.sum("n").cast("long").alias("visits")
    )


def uncatalogued_visits(visits: DataFrame, lessons: DataFrame, site: Site = SITE) -> DataFrame:
    """Lesson-type visits whose URL is in no lesson line, counted per URL."""
    counts = lesson_url_counts(visits, ["source_type"], site)
    known = lessons.select(F.col("video_url").alias("url")).distinct()
    return (
        counts.join(known, "url", "left_anti")
        .groupBy("url")
        .agg(F.min("source_type").alias("source_type"), F.sum("n").cast("long").alias("times"))
    )


def city_ranking(day_city_counts: DataFrame) -> DataFrame:
    """Dense rank of cities by visits within each day."""
    w = Window.partitionBy("day").orderBy(F.col("times").desc())
    return day_city_counts.withColumn("rank", F.dense_rank().over(w).cast("long"))
