"""Minutes whose visits differ from what the same minute had on earlier days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions.timefmt import day_text
from visitlens.operators.audiences import readable_times
from visitlens.session import checkpointed
from visitlens.settings import SITE, Site

# Earlier days that a minute is compared with: at most, and at least.
MOST_DAYS, LEAST_DAYS = 7, 3
# How many times the usual spread a minute may differ.
LIMIT = 4


def median(values: Column) -> Column:
    """The median of an array of numbers; of an even count, the mean of the middle two."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def visit_anomalies(visits: DataFrame, site: Site = SITE) -> DataFrame:
    """Every minute of each day with enough days before it, with an alarm for outages and peaks.

    The log comes down to one count per day and minute first. A minute is
    compared with the median of the same minute on the latest earlier days
    with visits; the spread is the median difference from it.
    """
    day = day_text("time").cast("date").alias("day")
    counts = checkpointed(readable_times(visits, site).groupBy(day, "minute").agg(F.count(F.lit(1)).alias("visits")), "minute_counts")
    days = counts.groupBy("day").agg(F.max("minute").alias("latest"))
    ends = days.withColumn("final", F.lead("day").over(Window.orderBy("day")).isNull())
    minutes = F.sequence(F.lit(0), F.when(F.col("final"), F.col("latest")).otherwise(1439)).cast("array<long>")
    grid = ends.select("day", F.explode(minutes).alias("minute")).join(counts, ["day", "minute"], "left").fillna(0, "visits")
    before = Window.partitionBy("minute").orderBy("day").rowsBetween(-MOST_DAYS, -1)
    past = grid.withColumn("past", F.collect_list("visits").over(before)).where(F.size("past") >= LEAST_DAYS)
    usual = past.withColumn("expected", median(F.col("past"))).withColumn(
        "spread", median(F.transform("past", lambda n: F.abs(n - F.col("expected"))))
    )
    limit, more = LIMIT * F.greatest("spread", F.sqrt("expected"), F.lit(1.0)), F.col("visits") - F.col("expected")
    alarm = F.when(more > limit, "peak").when(-more > limit, "outage")
    return usual.select("day", "minute", "visits", "expected", "spread", alarm.alias("alarm"))
