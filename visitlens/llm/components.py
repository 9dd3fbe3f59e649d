"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.session import checkpointed

# More than a graph with 2^60 edges needs.
MOST_ROUNDS = 60


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of an edge, from columns `a` and `b`.

    The root is the component's smallest node. Each round hangs the larger
    neighbours of every node, then the smaller ones, on its smallest
    neighbour, until every component is a star; the number of rounds grows
    with the logarithm of the graph. Loops and repeated edges do no harm.
    """
    down = lambda rows: rows.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    now = checkpointed(down(edges), "components")
    state = _state(now)
    for _ in range(MOST_ROUNDS):
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        hung = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("m"))
        after = hung.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        now = checkpointed(down(after.select("e.*")), "components")
        before, state = state, _state(now)
        if before == state:
            root = now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(root)
    raise RuntimeError("the components did not settle")


def _state(edges: DataFrame) -> tuple:
    """The number of edges and a checksum that doesn't depend on their order."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
