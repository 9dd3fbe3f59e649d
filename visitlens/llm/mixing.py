"""Mixes a corpus towards target weights over a tree such as domain, language, source.

A token budget flows down the tree. Children share their parent's budget by
weight; one that cannot use its share, even repeated for the allowed number
of epochs, leaves the rest to its siblings, and only what they cannot use
either goes back to the parent's siblings. Each leaf then gives whole epochs
and a prefix of one more, in an order seeded per epoch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.llm.numbering import running_total
from visitlens.session import broadcast_if_small, checkpointed


def token_estimate(text: Column) -> Column:
    """Tokens of a text, taken as its white-space separated words; null has none."""
    clean = F.coalesce(text, F.lit(""))
    gaps = F.length(clean) - F.length(F.translate(clean, " \n\t", ""))
    return F.when(F.length(clean) > 0, gaps + 1).otherwise(0).cast("long")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple, float], smoothing: float, total: float | None, epochs: int) -> DataFrame:
    """Adds `budget`, in tokens, to a table of leaves (the levels and `tokens`).

    `weights` maps a path such as ("prose", "en") to its weight among its
    siblings. A node that it leaves out weighs as much as its share of its
    family's tokens, each taken to the power `smoothing`: so weights that add
    up to 1 are shares where a family is named whole, and comparable to the
    others' where it is not. Paths without rows do nothing. The sum of the
    budgets is `total` (default: all tokens) or what the leaves can supply, if
    less.
    """
    nodes = leaves.withColumn("supply", F.col("tokens") * float(epochs))
    top = nodes.groupBy(F.lit(0).alias("root")).agg(F.sum("tokens").cast("double").alias("all"))
    budget = top.select("root", (F.col("all") if total is None else F.lit(float(total))).alias("budget"))
    above: list[str] = ["root"]
    for depth, level in enumerate(levels, 1):
        path = list(levels[:depth])
        sums = nodes.withColumn("root", F.lit(0)).groupBy("root", *path).agg(F.sum("supply").alias("supply"), F.sum("tokens").alias("tokens"))
        family = ["root", *path[:-1]]
        flat = F.pow(F.greatest("tokens", F.lit(1)).cast("double"), F.lit(smoothing))
        weight = flat / F.sum(flat).over(Window.partitionBy(*family))
        for names, value in weights.items():
            if len(names) == depth:
                here = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.lit(n)) for c, n in zip(path, names)))
                weight = F.when(here, F.lit(float(value))).otherwise(weight)
        parents = budget.select(*(F.col(c).alias(f"p_{c}") for c in above), "budget")
        same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"p_{c}")) for c in above))
        shared = sums.withColumn("weight", weight).join(parents, same).drop(*(f"p_{c}" for c in above))
        budget = _share(shared, family).select("root", *path, "budget")
        above = ["root", *path]
    return budget.drop("root")


def _share(nodes: DataFrame, family: list[str]) -> DataFrame:
    """Splits each family's `budget` by weight; none gets more than its `supply`."""
    scarce_first = Window.partitionBy(*family).orderBy(F.col("supply") / F.col("weight"), "weight")
    earlier = scarce_first.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy(*family)
    taken = F.coalesce(F.sum("supply").over(earlier), F.lit(0.0))
    heavier = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    full = nodes.withColumn("full", F.col("supply") * heavier <= (F.col("budget") - taken) * F.col("weight"))
    rest = F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("supply"))).over(everyone), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everyone)
    return full.withColumn("budget", F.when(F.col("full"), F.col("supply")).otherwise(rest * F.col("weight") / open_weight))


def mix_sources(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[tuple, float] | None = None,
    total: float | None = None,
    epochs: int = 4,
    smoothing: float = 0.7,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    epoch_column: str = "epoch",
) -> DataFrame:
    """The documents that meet the target weights, with all their columns and their epoch.

    A document taken in several epochs is returned once for each. The epoch
    takes the place of a column of its name. `levels`
    names the tree's levels from the top, with the column that gives each;
    null is a name like any other. Where the cut falls follows from a hash of
    the id, so that only small columns are shuffled, never texts. Documents
    without an id or with the same id are taken or left together.
    """
    names = [f"level_{name}" for name in levels]
    tagged = docs.withColumns(dict(zip(names, levels.values())))
    sized = checkpointed(tagged.select(F.col(id_column).alias("id"), *names, token_estimate(F.col(text_column)).alias("tokens")), "mix-tokens")
    leaves = sized.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    renamed = {(*path,): value for path, value in (weights or {}).items()}
    budgets = leaf_budgets(leaves, names, renamed, smoothing, total, epochs)
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"b_{c}")) for c in names))
    keyed = budgets.select(*(F.col(c).alias(f"b_{c}") for c in names), "budget")
    plan = checkpointed(
        leaves.join(keyed, same)
        .select(*names, F.col("budget"), F.greatest("tokens", F.lit(1)).alias("supply"))
        .select(*names, F.floor(F.col("budget") / F.col("supply") + 1e-9).cast("int").alias("full"), "budget", "supply")
        .select(*names, "full", F.greatest(F.lit(0.0), F.col("budget") - F.col("full") * F.col("supply")).alias("rest")),
        "mix-plan",
    )
    order = lambda key, full: F.xxhash64(key, full, F.lit(seed))
    side, _ = broadcast_if_small(plan.select(*(F.col(c).alias(f"b_{c}") for c in names), "full", "rest"))
    ranked = running_total(
        sized.join(side, same).drop(*(f"b_{c}" for c in names)).withColumn("rank", order(F.col("id"), F.col("full"))), names, F.col("rank"), F.col("tokens")
    )
    inside = F.when(F.col("before") < F.col("rest"), F.col("rank"))
    cuts = ranked.groupBy(*names, "full").agg(F.max(inside).alias("cut"))
    side, _ = broadcast_if_small(checkpointed(cuts.select(*(F.col(c).alias(f"b_{c}") for c in names), F.col("full").alias("b_full"), F.col("cut").alias("b_cut")), "mix-cuts"))
    last = F.coalesce(order(F.col(id_column), F.col("b_full")) <= F.col("b_cut"), F.lit(False)).cast("int")
    taken = tagged.join(side, same).withColumn("b_epochs", F.col("b_full") + last).where("b_epochs > 0")
    return taken.select(*(c for c in docs.columns if c != epoch_column), F.explode(F.sequence(F.lit(1), "b_epochs")).alias(epoch_column))
