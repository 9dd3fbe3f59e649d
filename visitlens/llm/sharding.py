"""Weighted rendezvous sharding.

Every shard draws a number for every key and the smallest draw wins. A
shard's draws depend on nothing but the key and the shard, so adding one
moves only those keys that the new shard wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.llm.numbering import running_total
from visitlens.session import checkpointed


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, of a key; each gets keys in proportion to its weight.

    Weights must be positive. Rows with a null key share one shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    draws = []
    for shard, weight in enumerate(weights):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
        draws.append(F.struct((-F.log(uniform) / float(weight)).alias("draw"), F.lit(shard).alias("shard")))
    return F.array_min(F.array(*draws))["shard"] if len(draws) > 1 else F.lit(0)


def assign_shards(
    docs: DataFrame, weights: Sequence[float], grown: Sequence[float] | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: its shard and its slot there.

    Columns: the id, size (UTF-8 bytes of the text plus 8 for the id),
    text_crc32, shard, slot (0 to the shard's row count less one) and
    grown_shard, the shard under the weights `grown`. A null text has no
    bytes. Repeated rows share a shard and get slots of their own.
    """
    text, key = F.coalesce(F.col(text_column), F.lit("")), F.col(id_column)
    placed = checkpointed(
        docs.select(
            key,
            (F.octet_length(text) + F.lit(8).cast("long")).alias("size"),
            F.crc32(text).alias("text_crc32"),
            rendezvous_shard(key, weights).alias("shard"),
            (rendezvous_shard(key, grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
        ),
        "shards",
    )
    order = F.xxhash64(key, F.col("text_crc32"), F.lit("slot"))
    return running_total(placed, ["shard"], order, F.lit(1).cast("long"), ties=(id_column,)).withColumnRenamed("before", "slot")
