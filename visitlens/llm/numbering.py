"""Running totals within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Slices of the hash range: no task holds more than one slice of a group.
SLICE_BITS = 10


def running_total(rows: DataFrame, groups: Sequence[str], order: Column, amount: Column, ties: Sequence[str] = ()) -> DataFrame:
    """Adds `before`, the sum of `amount` over the earlier rows of the same group.

    `order` is a 64-bit hash. Each group is cut into slices of the hash range;
    the slices' sums give where each slice starts, so that a group that holds
    a third of all rows is still spread over many tasks. `rows` is read
    twice and should be a stored table. Null is a group like any other.
    """
    keys = [*groups, "slice"]
    sliced = rows.withColumns({"order": order, "amount": amount}).withColumn("slice", F.shiftright("order", 64 - SLICE_BITS))
    sums = sliced.groupBy(*keys).agg(F.sum("amount").alias("total"))
    earlier = Window.partitionBy(*groups).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*(F.col(k).alias(f"s_{k}") for k in keys), F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    same = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"s_{k}")) for k in keys))
    within = Window.partitionBy(*keys).orderBy("order", *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (
        sliced.join(starts, same)
        .withColumn("before", F.col("offset") + F.coalesce(F.sum("amount").over(within), F.lit(0)))
        .drop("slice", "offset", "amount", "order", *(f"s_{k}" for k in keys))
    )
