"""One analysis run over a folder of inputs, with its shared intermediates.

The range segments and the course menu are small lookup tables that many
plans use; they are built once per run and written to the shared folder,
so they hold no executor memory and survive a lost executor. The log itself
is never cached: each plan reads only the columns it needs and Spark
prunes the rest at the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from visitlens.operators.catalog import course_catalog, course_menu, lesson_catalog
from visitlens.operators.common import Parsed
from visitlens.operators.enrich import enriched_visits, lesson_visits
from visitlens.operators.fields import clean_log
from visitlens.operators.geo import lookup_segments
from visitlens.operators.visits import daily_visits, visits, visits_with_source
from visitlens.session import checkpointed, ensure_adaptive
from visitlens.settings import SITE, Site
from visitlens.sources.tables import Inputs


class Analysis:
    """Inputs of one run plus the lookup tables derived from them."""

    def __init__(self, spark: SparkSession, inputs: Inputs, site: Site = SITE):
        self.spark = spark
        self.inputs = inputs
        self.site = site
        ensure_adaptive(spark)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, site: Site = SITE) -> "Analysis":
        return cls(spark, Inputs.from_folder(spark, folder), site)

    @property
    def access_log(self) -> DataFrame:
        return self.inputs.access_log

    @cached_property
    def segments(self) -> DataFrame:
        return lookup_segments(self.inputs.ip_ranges)

    @cached_property
    def courses(self) -> Parsed:
        return course_catalog(self.inputs.course_lines)

    @cached_property
    def lessons(self) -> Parsed:
        return lesson_catalog(self.inputs.lesson_lines)

    @cached_property
    def menu(self) -> DataFrame:
        return checkpointed(course_menu(self.courses.rows, self.lessons.rows), "menu")

    def visits(self) -> DataFrame:
        return visits(self.access_log, self.segments, self.site)

    def visits_with_source(self) -> DataFrame:
        return visits_with_source(self.access_log, self.segments, self.site)

    def cleaned(self) -> Parsed:
        return clean_log(self.access_log, self.site)

    def daily(self) -> Parsed:
        return daily_visits(self.cleaned().rows, self.segments, self.site)

    def enriched(self) -> DataFrame:
        return enriched_visits(self.visits(), self.menu)

    def lesson_visits(self) -> DataFrame:
        return lesson_visits(self.enriched(), self.site)
