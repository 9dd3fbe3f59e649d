"""IPv4 range lookups without nested-loop joins.

A range join on `start <= ip <= end` plans as a nested loop. Instead every
range is cut into aligned power-of-two blocks (at most two per bit level)
and every address yields its 33 prefixes, one per level; an address lies in
a range exactly when one of its prefixes equals one of the range's blocks.
That turns containment into an equi-join that finds each covering range
once, with no candidate pairs to filter.

For per-row lookups the ranges are first resolved into disjoint segments,
each inside one address bucket, with the winning city of overlapping ranges
already chosen. Visits then join that table on their bucket, so a
size-checked broadcast keeps the large log from shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions.ipv4 import ipv4_number
from visitlens.session import broadcast_if_small, checkpointed

UNKNOWN_CITY = "unknown"
# Bits below the bucket key: /16 buckets, so a range touches few buckets
# while a bucket holds few segments.
BUCKET_SHIFT = 16

# Levels of aligned blocks: all of IPv4 for lookups, and more where ranges are
# compared as they were given.
IPV4_LEVELS, ALL_LEVELS = 32, 61

_BLOCKS_SQL = """
flatten(transform(sequence(0, {levels}), l ->
  transform(
    filter(
      array_distinct(array(
        shiftright(ip_start + shiftleft(1L, l) - 1, l),
        shiftright(ip_end + 1, l) - 1)),
      p -> shiftright(ip_start + shiftleft(1L, l) - 1, l) <= shiftright(ip_end + 1, l) - 1
        AND NOT (shiftright(p, 1) >= shiftright(ip_start + shiftleft(1L, l + 1) - 1, l + 1)
                 AND shiftright(p, 1) <= shiftright(ip_end + 1, l + 1) - 1)),
    p -> named_struct('lvl', l, 'prefix', p))))
"""


def valid_ranges(ip_ranges: DataFrame) -> DataFrame:
    """Ranges whose start is not after their end."""
    return ip_ranges.select("ip_start", "ip_end", "city").filter(F.col("ip_start") <= F.col("ip_end"))


def lookup_ranges(ip_ranges: DataFrame) -> DataFrame:
    """Ranges cut to the IPv4 space; those wholly outside it hold no address."""
    return valid_ranges(
        ip_ranges.select(
            F.greatest("ip_start", F.lit(0)).alias("ip_start"), F.least("ip_end", F.lit(4294967295)).alias("ip_end"), "city"
        )
    )


def range_blocks(ranges: DataFrame, levels: int = IPV4_LEVELS) -> DataFrame:
    """Each range's maximal aligned blocks as (lvl, prefix) plus its columns."""
    return ranges.select("*", F.explode(F.expr(_BLOCKS_SQL.format(levels=levels))).alias("_b")).select(
        F.col("_b.lvl").alias("lvl"), F.col("_b.prefix").alias("prefix"), *[c for c in ranges.columns]
    )


def address_prefixes(df: DataFrame, number: str, levels: int = IPV4_LEVELS) -> DataFrame:
    """One row per (row, level) with the address prefix at that level."""
    return df.select("*", F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("lvl")).withColumn(
        "prefix", F.expr(f"shiftright(`{number}`, lvl)")
    )


def covering_ranges(points: DataFrame, number: str, ranges: DataFrame, levels: int = IPV4_LEVELS) -> DataFrame:
    """Every (point row, range) pair where the range holds the point's number."""
    blocks, _ = broadcast_if_small(range_blocks(ranges, levels))
    keyed = address_prefixes(points, number, levels)
    return keyed.join(blocks, ["lvl", "prefix"], "inner").drop("lvl", "prefix")


def _winner(ranges_cols: tuple[str, str, str] = ("ip_start", "ip_end", "city")) -> Column:
    """Greatest start, then smallest end, then smallest city."""
    start, end, city = ranges_cols
    return F.min(F.struct((-F.col(start)).alias("neg_start"), F.col(end).alias("end"), F.col(city).alias("city")))


def resolve_segments(ip_ranges: DataFrame, shift: int = BUCKET_SHIFT) -> DataFrame:
    """Disjoint (bucket, seg_start, seg_end, city) segments of the range table.

    Segment edges are every range start, every range end + 1 and every
    touched bucket start; the city of a segment is the winner at its first
    address among the ranges holding it, so overlaps are settled once here.
    """
    ranges = lookup_ranges(ip_ranges)
    edges = (
        ranges.select(F.col("ip_start").alias("point"))
        .unionByName(ranges.select((F.col("ip_end") + 1).alias("point")))
        .unionByName(
            ranges.select(
                F.explode(F.sequence(F.shiftright("ip_start", shift), F.shiftright("ip_end", shift))).alias("b")
            ).select(F.shiftleft("b", shift).alias("point"))
        )
        .filter(F.col("point") <= 4294967295)
        .distinct()
    )
    # Of the ranges that hold a block, one wins all of it. So an address meets at
    # most one range per level, however deeply ranges are nested.
    blocks = range_blocks(ranges).groupBy("lvl", "prefix").agg(_winner().alias("w"))
    side, _ = broadcast_if_small(checkpointed(blocks, "range_blocks"))
    winners = (
        address_prefixes(edges, "point")
        .join(side, ["lvl", "prefix"])
        .groupBy("point")
        .agg(F.min("w").alias("w"))
        .select("point", F.col("w.city").alias("city"))
    )
    bucket = F.shiftright("point", shift)
    w = Window.partitionBy("bucket").orderBy("point")
    segments = (
        edges.join(winners, "point", "left")
        .withColumn("bucket", bucket)
        .withColumn("next", F.lead("point").over(w))
        .select(
            "bucket",
            F.col("point").alias("seg_start"),
            (F.coalesce(F.col("next"), F.shiftleft(F.col("bucket") + 1, shift)) - 1).alias("seg_end"),
            "city",
        )
        .filter(F.col("city").isNotNull())
    )
    return segments


def lookup_segments(ip_ranges: DataFrame, shift: int = BUCKET_SHIFT) -> DataFrame:
    """Resolved segments, written once to the shared folder so lookups and size checks reuse them."""
    return checkpointed(resolve_segments(ip_ranges, shift), "segments")


def attach_city(
    df: DataFrame, segments: DataFrame, ip_col: str = "ip", out: str = "city", shift: int = BUCKET_SHIFT
) -> DataFrame:
    """Adds the city of each row's address; invalid or unplaced gives `unknown`.

    Segments are disjoint, so each row matches at most one. The segment table
    is broadcast after a check of its size; a larger one falls back to a
    shuffle join on the bucket.
    """
    side, _ = broadcast_if_small(segments)
    side = side.select(
        F.col("bucket").alias("_bucket"),
        F.col("seg_start").alias("_seg_start"),
        F.col("seg_end").alias("_seg_end"),
        F.col("city").alias("_seg_city"),
    )
    keyed = df.withColumn("_ipn", ipv4_number(ip_col)).withColumn("_bucket", F.shiftright("_ipn", shift))
    joined = keyed.join(
        side,
        (keyed["_bucket"] == side["_bucket"])
        & (keyed["_ipn"] >= side["_seg_start"])
        & (keyed["_ipn"] <= side["_seg_end"]),
        "left",
    )
    return joined.withColumn(out, F.coalesce(F.col("_seg_city"), F.lit(UNKNOWN_CITY))).drop(
        "_ipn", "_bucket", "_seg_start", "_seg_end", "_seg_city"
    )


def ip_region(addresses: DataFrame, segments: DataFrame) -> DataFrame:
    """(ip, ip_number, city) for each distinct address text."""
    distinct_ips = addresses.select("ip").distinct()
    with_city = attach_city(distinct_ips, segments)
    return with_city.select("ip", ipv4_number("ip").alias("ip_number"), "city")


def range_overlaps(ip_ranges: DataFrame) -> DataFrame:
    """Every unordered pair of range rows that share an address.

    Rows are told apart by position (identical rows form a pair). A pair is
    found once, from the later range's start lying in the earlier range. Ranges
    that run past the IPv4 space are compared as given.
    """
    ident = Window.partitionBy("ip_start", "ip_end", "city").orderBy(F.lit(1))
    a = valid_ranges(ip_ranges).withColumn("occ", F.row_number().over(ident))
    b = a.select(
        F.col("ip_start").alias("b_start"),
        F.col("ip_end").alias("b_end"),
        F.col("city").alias("b_city"),
        F.col("occ").alias("b_occ"),
    )
    pairs = covering_ranges(b, "b_start", a, ALL_LEVELS)
    a_key = F.struct("ip_start", "ip_end", "city", "occ")
    b_key = F.struct("b_start", "b_end", "b_city", "b_occ")
    return pairs.filter(a_key < b_key).select(
        F.col("ip_start").alias("a_start"),
        F.col("ip_end").alias("a_end"),
        F.col("city").alias("a_city"),
        "b_start",
        "b_end",
        "b_city",
        (F.least("ip_end", "b_end") - F.greatest("ip_start", "b_start") + 1).alias("shared"),
    )


def range_table_status(overlaps: DataFrame, path: str) -> bool:
    """Records whether the range table is fit for lookups: valid only without overlaps.

    A one-row table (valid, overlapping_pairs) is written to `path` so later
    runs can refuse an invalid range table; returns the validity.
    """
    status = overlaps.agg(F.count(F.lit(1)).alias("overlapping_pairs")).withColumn(
        "valid", F.col("overlapping_pairs") == 0
    )
    status.write.mode("overwrite").parquet(path)
    return bool(overlaps.sparkSession.read.parquet(path).first()["valid"])
