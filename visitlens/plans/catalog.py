"""Plans over the catalogs and the visits joined to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.operators import catalog as cat
from visitlens.operators import reports as ops
from visitlens.operators.enrich import MENU_COLUMNS
from visitlens.operators.geo import range_overlaps
from visitlens.plans.context import Analysis
from visitlens.session import checkpointed, lasting_path, work_path
from visitlens.sinks.files import write_table
from visitlens.sinks.versioned import VersionedTable
from visitlens.sources.tables import COURSE_LINES, IP_RANGES, LESSON_LINES, read_table


def course_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed course lines; rejected lines are written beside them with a reason."""
    parsed = cat.course_catalog(read_table(spark, folder, COURSE_LINES))
    write_table(parsed.rejects, work_path(spark, "course_catalog", "rejects", fresh=True))
    return parsed.rows


def lesson_catalog(spark: SparkSession, folder: str) -> DataFrame:
    parsed = cat.lesson_catalog(read_table(spark, folder, LESSON_LINES))
    write_table(parsed.rejects, work_path(spark, "lesson_catalog", "rejects", fresh=True))
    return parsed.rows


def course_menu(spark: SparkSession, folder: str) -> DataFrame:
    return Analysis.from_folder(spark, folder).menu


def enriched_visits(spark: SparkSession, folder: str) -> DataFrame:
    return Analysis.from_folder(spark, folder).enriched()


def lesson_visits(spark: SparkSession, folder: str) -> DataFrame:
    return Analysis.from_folder(spark, folder).lesson_visits()


def preview_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """The job as first written: print the nested join's schema and twenty rows.

    The printed table keeps the visit and the course menu as nested records;
    the returned rows are the same twenty, flat.
    """
    run = Analysis.from_folder(spark, folder)
    sample = checkpointed(run.enriched().limit(20), "preview")
    visit_cols = [c for c in sample.columns if c not in MENU_COLUMNS]
    nested = sample.select(
        F.struct(*visit_cols).alias("origin_log"),
        F.struct(
            F.struct(F.col("course_url").alias("url"), F.col("course_name").alias("name"), "label").alias("learn"),
            F.struct(F.col("course_url").alias("url"), F.col("url").alias("video_url"), F.col("lesson_name").alias("name")).alias("video"),
        ).alias("course_menu"),
    )
    nested.printSchema()
    nested.show(20, truncate=False)
    return sample


def top_videos_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    run = Analysis.from_folder(spark, folder)
    return ops.top_videos_per_minute(run.visits(), run.menu)


def top_courses_per_day(spark: SparkSession, folder: str) -> DataFrame:
    run = Analysis.from_folder(spark, folder)
    return ops.top_courses_per_day(run.visits(), run.menu, site=run.site)


def label_share_by_city(spark: SparkSession, folder: str) -> DataFrame:
    run = Analysis.from_folder(spark, folder)
    return ops.label_share_by_city(ops.label_city(run.visits(), run.menu, run.site))


def label_city_rollup(spark: SparkSession, folder: str) -> DataFrame:
    run = Analysis.from_folder(spark, folder)
    return ops.label_city_rollup(run.visits(), run.menu, run.site)


def label_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    run = Analysis.from_folder(spark, folder)
    return ops.label_daily_trend(run.visits(), run.menu, run.site)


def course_reach(spark: SparkSession, folder: str) -> DataFrame:
    run = Analysis.from_folder(spark, folder)
    return ops.course_reach(run.visits(), run.menu, run.site)


def hourly_label_visits(spark: SparkSession, folder: str) -> DataFrame:
    run = Analysis.from_folder(spark, folder)
    return ops.hourly_label(run.visits(), run.menu, run.site)


def uncatalogued_visits(spark: SparkSession, folder: str) -> DataFrame:
    run = Analysis.from_folder(spark, folder)
    return ops.uncatalogued_visits(run.visits(), run.lessons.rows, run.site)


def catalog_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return cat.duplicate_courses(cat.course_catalog(read_table(spark, folder, COURSE_LINES)).rows)


def orphan_lessons(spark: SparkSession, folder: str) -> DataFrame:
    courses = cat.course_catalog(read_table(spark, folder, COURSE_LINES)).rows
    lessons = cat.lesson_catalog(read_table(spark, folder, LESSON_LINES)).rows
    return cat.orphan_lessons(courses, lessons)


def ip_range_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of ranges sharing addresses; any pair marks the table unfit for lookups."""
    from visitlens.operators.geo import range_table_status

    overlaps = checkpointed(range_overlaps(read_table(spark, folder, IP_RANGES)), "range_overlaps")
    range_table_status(overlaps, work_path(spark, "ip_ranges_status", fresh=True))
    return overlaps


def course_catalog_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Upserts every course crawl into the input's stored current course table and returns it."""
    parsed = cat.course_catalog(read_table(spark, folder, COURSE_LINES), keep_crawl_time=True).rows
    store = VersionedTable(spark, lasting_path(spark, "current_courses", folder))
    store.upsert(parsed, lambda rows: cat.latest_courses(rows))
    return store.read().select("url", "name", "label", "crawled_at")


def lesson_catalog_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Upserts every lesson crawl into the input's stored current lesson table and returns it."""
    parsed = cat.lesson_catalog(read_table(spark, folder, LESSON_LINES), keep_crawl_time=True).rows
    store = VersionedTable(spark, lasting_path(spark, "current_lessons", folder))
    store.upsert(parsed, lambda rows: cat.latest_lessons(rows))
    return store.read().select("video_url", "url", "name", "crawled_at")
