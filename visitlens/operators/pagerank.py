"""PageRank over the site's navigation graph.

With uniform teleport and uniform spreading of rank from pages without
out-links, the rank vector is proportional to the solution x of
x = 1 + d * M x, where M holds the normalised out-link weights. Iterating
that fixed point needs no global sum per step; only at the end is x scaled
to sum to 1.

Pages are numbered in blocks. A step groups by block what its pages get from
all others, and sends on one row of sums to each block that they link to, so
that steps move numbers instead of URLs. The links stay in memory by block.
Every few steps are written to the shared folder, which cuts the lineage and
lets a lost executor resume from there. The values are then scaled to the sum
that the solution must have; without that, their common excess or lack would
shrink only by the factor d in each step, and take twice as many steps.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.session import checkpointed

# Pages in a block, about.
BLOCK_PAGES = 1 << 16
# Steps between written tables; each is followed by a check for convergence.
WRITE_EVERY = 4

# What a block's pages get: `value` at the places `place`. A row without places
# holds the values of all pages of the block after the last step.
VALUES = "block long, place array<long>, value array<double>, total double, change double"
# Links from a block to another: from the page at `src`, the share `p` of its
# value to the page at place[slot].
LINKS = "block long, to_block long, src array<long>, slot array<long>, p array<double>, place array<long>"


def _numbered(edges: DataFrame) -> DataFrame:
    """(url, block, place) of every page; places count from 0 in each block."""
    pages = checkpointed(edges.select(F.col("src").alias("url")).union(edges.select("dst")).distinct(), "pages")
    dealt = pages.repartition(pages.count() // BLOCK_PAGES + 1, "url")
    ids = dealt.select("url", F.monotonically_increasing_id().alias("id"))
    # The upper bits of these ids are the partition's number.
    return checkpointed(ids.select("url", F.shiftright("id", 33).alias("block"), F.col("id").bitwiseAND((1 << 33) - 1).alias("place")), "page_numbers")


def _linked(edges: DataFrame, pages: DataFrame, damping: float) -> DataFrame:
    """The links of each block as rows of LINKS, one for each block they lead to."""

    def pack(key: tuple[pa.Scalar, ...], links: pa.Table) -> pa.Table:
        src, to_block, dst, w = (links[c].to_numpy() for c in ("place", "to_block", "to_place", "w"))
        p = damping * w / np.bincount(src, w)[src]
        order = np.argsort(to_block, kind="stable")
        blocks, starts = np.unique(to_block[order], return_index=True)
        rows = []
        for block, part in zip(blocks.tolist(), np.split(order, starts[1:])):
            place, slot = np.unique(dst[part], return_inverse=True)
            rows.append((key[0].as_py(), block, src[part], slot, p[part], place))
        whole, real = pa.list_(pa.int64()), pa.list_(pa.float64())
        types = (pa.int64(), pa.int64(), whole, whole, real, whole)
        names = ["block", "to_block", "src", "slot", "p", "place"]
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)

    to = pages.select(F.col("url").alias("dst"), F.col("block").alias("to_block"), F.col("place").alias("to_place"))
    placed = edges.join(pages.withColumnRenamed("url", "src"), "src").join(to, "dst")
    return placed.select("block", "place", "to_block", "to_place", "w").groupBy("block").applyInArrow(pack, LINKS)


def _step(scale: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """One step of a block, from what its pages got times `scale`."""

    def move(got: pa.Table, links: pa.Table) -> pa.Table:
        block, own = got["block"][0].as_py(), got["place"].is_null()
        before = scale * got.filter(own)["value"].combine_chunks().flatten().to_numpy()
        sent = got.filter(got["place"].is_valid())
        places, values = (sent[c].combine_chunks().flatten().to_numpy() for c in ("place", "value"))
        now = 1.0 + scale * np.bincount(places, values, len(before))
        rows = [(block, None, now, now.sum(), np.max(np.abs(now - before) / now))]
        for to_block, src, slot, p, place in zip(*(links[c] for c in ("to_block", "src", "slot", "p", "place"))):
            sums = np.bincount(slot.values.to_numpy(), now[src.values.to_numpy()] * p.values.to_numpy())
            rows.append((to_block.as_py(), place.values.to_numpy(), sums, sums.sum(), None))
        types = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64()), pa.float64(), pa.float64())
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], ["block", "place", "value", "total", "change"])

    return move


def page_rank(
    transitions: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_iterations: int = 400,
) -> DataFrame:
    """(url, rank) of every page in the graph; ranks sum to 1.

    Iterates until no page's value changes by more than `tolerance`
    relative to itself between two steps.
    """
    edges = transitions.filter(F.col("from_url") != F.col("to_url")).select(
        F.col("from_url").alias("src"), F.col("to_url").alias("dst"), F.col("transitions").cast("double").alias("w")
    )
    pages = _numbered(edges)
    sizes = pages.groupBy("block").agg(F.count(F.lit(1)).cast("int").alias("n"))
    n_pages, n_blocks = sizes.agg(F.sum("n"), F.count(F.lit(1))).first()
    if not n_pages:
        return pages.select("url", F.lit(0.0).alias("rank"))
    links = checkpointed(_linked(edges, pages, damping), "page_links").repartition(n_blocks, "block").sortWithinPartitions("block").persist()

    none = F.lit(None)
    x = sizes.select("block", none.cast("array<long>").alias("place"), F.array_repeat(F.lit(1.0), F.col("n")).alias("value"), none.cast("double").alias("total"), none.cast("double").alias("change"))
    scale = 1.0
    own = F.col("place").isNull()
    for step in range(1, max_iterations + 1):
        x = x.groupBy("block").cogroup(links.groupBy("block")).applyInArrow(_step(scale), VALUES)
        scale = 1.0
        if step % WRITE_EVERY and step != max_iterations:
            continue
        x = checkpointed(x, "page_values")
        total, sent, change = x.agg(F.sum(F.when(own, F.col("total"))), F.sum(F.when(~own, F.col("total"))), F.max("change")).first()
        if change < tolerance:
            break
        # The solution's sum is the number of pages and what they send.
        scale = n_pages / (total - sent)
    else:
        raise RuntimeError(f"ranks still changed after {max_iterations} steps")
    links.unpersist()
    values = x.filter(own).select("block", F.posexplode("value").alias("place", "x"))
    return pages.join(values, ["block", "place"]).select("url", (F.col("x") / F.lit(total)).alias("rank"))
