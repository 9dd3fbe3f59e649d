"""Approximate answers with bounded memory: distinct counts, quantiles, frequent URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.session import broadcast_if_small, checkpointed
from visitlens.settings import SITE, Site

# Relative standard deviation of the distinct-count sketch: 1%, i.e. about
# 16 KiB of registers per group, keeping errors far inside 5%.
DISTINCT_RSD = 0.01
# Stored and merged sketches of 2^14 registers are off by less than 1% as a rule.
VISITOR_SKETCH_BITS = 14
# Quantile sketch accuracy: rank error at most 1/10000 of the rows.
QUANTILE_ACCURACY = 10_000


def approx_visitors(df: DataFrame, by: str) -> DataFrame:
    return df.groupBy(by).agg(F.approx_count_distinct("ip", DISTINCT_RSD).alias("visitors_estimate"))


def approx_visitors_per_day(dated_visits: DataFrame) -> DataFrame:
    return dated_visits.groupBy("day").agg(
        F.approx_count_distinct("ip", DISTINCT_RSD).alias("visitors_estimate"),
        F.count(F.lit(1)).alias("visits"),
    )


def approx_visitors_per_label(visits: DataFrame, menu: DataFrame, site: Site = SITE) -> DataFrame:
    """Distinct addresses per label: one sketch for each lesson URL, merged by the menu's labels."""
    visitor = F.when(F.col("ip").isNotNull(), F.xxhash64("ip"))
    lessons = visits.filter(F.col("source_type").isin(*site.lesson_types))
    seen = lessons.groupBy("url").agg(F.hll_sketch_agg(visitor, VISITOR_SKETCH_BITS).alias("sketch"))
    side, _ = broadcast_if_small(menu)
    joined = seen.join(side.select(F.col("lesson_url").alias("url"), "label"), "url")
    return joined.groupBy("label").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("visitors_estimate"))


def traffic_quantiles(dated_visits: DataFrame) -> DataFrame:
    q = F.percentile_approx("traffic", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return dated_visits.groupBy("source_type").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "source_type",
        "rows",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def heavy_hitters(df: DataFrame, column: str, share: float = 0.005) -> DataFrame:
    """Values making up at least `share` of the rows, with their counts.

    Built-in frequent-items counting (a bounded set of counters per
    partition) proposes at most 1/support candidates with no false
    negatives; a second pass counts only those candidates exactly, and the
    same pass counts all rows, so the threshold is exact.
    """
    support = share * 0.8
    candidates = df.stat.freqItems([column], support).first()[0] or []
    counts = df.groupBy(F.when(F.col(column).isin(*candidates), F.col(column)).alias(column)).agg(
        F.count(F.lit(1)).alias("times_estimate")
    )
    counted = checkpointed(counts, "frequent_values")
    total = counted.agg(F.sum("times_estimate")).first()[0] or 0
    return counted.filter(F.col(column).isNotNull() & (F.col("times_estimate") >= F.lit(share * total)))


def add_daily_visitors(stored: DataFrame | None, visits: DataFrame) -> DataFrame:
    """Sketches of each day's visitors (day, sketch), with new visits (day, ip) added to the stored ones."""
    new = visits.groupBy("day").agg(F.hll_sketch_agg("ip", VISITOR_SKETCH_BITS).alias("sketch"))
    both = new if stored is None else stored.unionByName(new)
    return both.groupBy("day").agg(F.hll_union_agg("sketch").alias("sketch"))


def rolling_visitors(daily: DataFrame, periods: tuple[int, ...] = (7, 28)) -> DataFrame:
    """For each stored day, about how many distinct visitors came in each period that ends with it."""
    reach = F.sequence(F.lit(0), F.lit(max(periods) - 1))
    spread = daily.select("sketch", F.explode(reach).alias("later"), "day").select("sketch", "later", F.date_add("day", F.col("later")).alias("day"))
    ended = spread.join(daily.select("day"), "day")
    count = lambda n: F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("later") < n, F.col("sketch")))).alias(f"visitors_{n}")
    return ended.groupBy("day").agg(*(count(n) for n in periods))
