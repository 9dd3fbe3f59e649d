"""Course and lesson catalogs from the crawler's comma-separated lines.

Lines have no header and no quoting. Fields are split on commas with
trailing empty fields dropped; a line with fewer than three fields is
rejected (or, in strict mode, fails the call). Spaces are removed from
every field but the first, so a padded course URL keeps its space and will
not match its lessons: the catalogs are taken as the crawler wrote them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions.text import split_drop_trailing, strip_spaces
from visitlens.operators.common import Parsed, strict

TOO_FEW_FIELDS = "too_few_fields"


def _three_fields(lines: DataFrame) -> DataFrame:
    fields = split_drop_trailing("line", ",", 4)
    return lines.select("*", fields.alias("_f")).withColumn("_ok", F.size("_f") >= 3)


def course_catalog(course_lines: DataFrame, keep_crawl_time: bool = False, strict_mode: bool = False) -> Parsed:
    """(url, name, label) of each course line; spaces removed from name and label."""
    f = _three_fields(course_lines)
    extra = ["crawled_at"] if keep_crawl_time else []
    rows = f.filter("_ok").select(
        F.get("_f", 0).alias("url"),
        strip_spaces(F.get("_f", 1)).alias("name"),
        strip_spaces(F.get("_f", 2)).alias("label"),
        *extra,
    )
    rejects = f.filter(~F.col("_ok")).select("line", F.lit(TOO_FEW_FIELDS).alias("reason"))
    return strict(Parsed(rows, rejects), "course list") if strict_mode else Parsed(rows, rejects)


def lesson_catalog(lesson_lines: DataFrame, keep_crawl_time: bool = False, strict_mode: bool = False) -> Parsed:
    """(url, video_url, name) of each lesson line; url is the course URL."""
    f = _three_fields(lesson_lines)
    extra = ["crawled_at"] if keep_crawl_time else []
    rows = f.filter("_ok").select(
        F.get("_f", 0).alias("url"),
        strip_spaces(F.get("_f", 1)).alias("video_url"),
        strip_spaces(F.get("_f", 2)).alias("name"),
        *extra,
    )
    rejects = f.filter(~F.col("_ok")).select("line", F.lit(TOO_FEW_FIELDS).alias("reason"))
    return strict(Parsed(rows, rejects), "lesson list") if strict_mode else Parsed(rows, rejects)


def course_menu(courses: DataFrame, lessons: DataFrame) -> DataFrame:
    """Every (course, lesson) pair with equal course URLs, repeats multiplying."""
    c = courses.select(
        F.col("url").alias("course_url"), F.col("name").alias("course_name"), "label"
    )
    lessons_keyed = lessons.select(
        F.col("url").alias("course_url"), F.col("video_url").alias("lesson_url"), F.col("name").alias("lesson_name")
    )
    return c.join(lessons_keyed, "course_url", "inner").select(
        "course_url", "course_name", "label", "lesson_url", "lesson_name"
    )


def latest_courses(courses_with_time: DataFrame) -> DataFrame:
    """One row per course URL from its latest crawl; ties go to the smallest label, then name."""
    best = F.min(
        F.struct(
            (-F.unix_micros("crawled_at")).alias("k"),
            F.col("label").alias("label"),
            F.col("name").alias("name"),
            F.col("crawled_at").alias("crawled_at"),
        )
    )
    return courses_with_time.groupBy("url").agg(best.alias("b")).select(
        "url", "b.name", "b.label", "b.crawled_at"
    )


def latest_lessons(lessons_with_time: DataFrame) -> DataFrame:
    """One row per lesson URL from its latest crawl; ties go to the smallest course URL, then name."""
    best = F.min(
        F.struct(
            (-F.unix_micros("crawled_at")).alias("k"),
            F.col("url").alias("url"),
            F.col("name").alias("name"),
            F.col("crawled_at").alias("crawled_at"),
        )
    )
    return lessons_with_time.groupBy("video_url").agg(best.alias("b")).select(
        "video_url", "b.url", "b.name", "b.crawled_at"
    )


def duplicate_courses(courses: DataFrame) -> DataFrame:
    """Course URLs listed more than once, with their row and distinct label counts."""
    return (
        courses.groupBy("url")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("label").alias("labels"))
        .filter(F.col("rows") > 1)
    )


def orphan_lessons(courses: DataFrame, lessons: DataFrame) -> DataFrame:
    """Lesson rows whose course URL matches no course row."""
    return lessons.join(courses.select("url").distinct(), "url", "left_anti").select("url", "video_url", "name")
