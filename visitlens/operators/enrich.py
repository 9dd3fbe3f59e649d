"""Joining visits to the course menu.

Row-level joins keep every matching pair, so repeated catalog lines
multiply visits exactly as the reports expect. The menu is broadcast only
after its rows are counted; a menu too large for that is joined with a
shuffle, where adaptive execution splits the partition of a hot lesson.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.session import broadcast_if_small
from visitlens.settings import SITE, Site

MENU_COLUMNS = ("course_url", "course_name", "label", "lesson_name")


def enriched_visits(visits: DataFrame, menu: DataFrame) -> DataFrame:
    """Visits whose site-relative URL equals a menu lesson URL, one row per pair."""
    side, _ = broadcast_if_small(menu)
    side = side.select(F.col("lesson_url").alias("url"), *MENU_COLUMNS)
    return visits.join(side, "url", "inner").select(*visits.columns, *MENU_COLUMNS)


def lesson_visits(enriched: DataFrame, site: Site = SITE) -> DataFrame:
    """Enriched visits to lesson types (video and code by default)."""
    return enriched.filter(F.col("source_type").isin(*site.lesson_types))
