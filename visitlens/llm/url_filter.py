"""URL filter: host rules first, then a list of unwanted canonical URLs.

The list may hold billions of URLs, so pages meet it in two steps: a blocked
Bloom filter, one small row per block, turns away nearly every page that is
not listed and decides it at once; only the rest meets the list itself, in an
exact hash join on the canonical URL that removes the false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.session import checkpointed

# Bits set per URL, all in one 64-bit word of its block.
BITS_PER_URL = 6
# URLs for each 64-bit word: about 1 % of unlisted pages pass.
URLS_PER_WORD = 5
# Words in each block, which is one row of the filter.
WORDS_PER_BLOCK = 8


def url_host(url: Column) -> Column:
    """The lower-cased text between `://` and the next `/`, `?` or `#`; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end; empty without a host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """One form for the addresses of a page: no scheme, `www.` or `m.`, query,
    fragment, `.html` or closing slash. Null for text that is no URL."""
    host, path = F.regexp_replace(url_host(url), r"^(www|m)\.", ""), F.regexp_replace(url_path(url), r"(\.html?)?/*$", "")
    return F.when(host != "", F.concat(host, path))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest (verdict, host, path) rule that fits, as a struct; null if none does.

    A rule fits its host and all subdomains, where the path starts with its own.
    """
    chosen = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1]) + len(r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        chosen = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(name + start).alias("rule"))).otherwise(chosen)
    return chosen


def _block(url: Column, blocks: Column) -> Column:
    return F.pmod(F.xxhash64(url), blocks)


def _word(url: Column) -> Column:
    return F.pmod(F.xxhash64(url, F.lit("word")), F.lit(WORDS_PER_BLOCK))


def _mask(url: Column) -> Column:
    """The bits that a URL sets in its word."""
    h = F.xxhash64(url, F.lit("bits"))
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(h, 6 * i).bitwiseAND(63).cast("int")) for i in range(BITS_PER_URL)]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def bloom_blocks(listed: DataFrame, blocks: int) -> DataFrame:
    """The filter of a column `listed`: (block, words), a row for each block in use."""
    url = F.col("listed")
    masks = listed.groupBy(_block(url, F.lit(blocks)).alias("block")).agg(
        *(F.bit_or(F.when(_word(url) == i, _mask(url)).otherwise(F.lit(0).cast("long"))).alias(f"w{i}") for i in range(WORDS_PER_BLOCK))
    )
    return masks.select("block", F.array(*(f"w{i}" for i in range(WORDS_PER_BLOCK))).alias("words"))


def judge_urls(
    pages: DataFrame,
    listed: DataFrame,
    rules: Sequence[tuple[str, str, str]] = (),
    id_column: str = "page_id",
    url_column: str = "url",
    listed_column: str = "url",
) -> DataFrame:
    """One row per page: its id, host, path, rule and verdict (`allow` or `block`).

    A fitting rule decides. Without one, pages whose canonical URL is that of
    a `listed` row are blocked and all others allowed, also those whose URL is
    null or no URL. Repeated pages are each judged; nulls and repeats in the
    list do not count.
    """
    names = checkpointed(listed.select(canonical_url(F.col(listed_column)).alias("listed")).where("listed IS NOT NULL").distinct(), "listed-urls")
    blocks = max(1, names.count() // (URLS_PER_WORD * WORDS_PER_BLOCK))
    seen = pages.select(
        F.col(id_column).alias("id"), url_host(F.col(url_column)).alias("host"), url_path(F.col(url_column)).alias("path"), canonical_url(F.col(url_column)).alias("name")
    ).select("*", _block(F.coalesce("name", F.col("id").cast("string")), F.lit(blocks)).alias("block"), _mask(F.col("name")).alias("mask"))
    possible = F.get("words", _word(F.col("name"))).bitwiseAND(F.col("mask")) == F.col("mask")
    probed = checkpointed(
        seen.join(bloom_blocks(names, blocks), "block", "left").select("id", "host", "path", F.when(possible, F.col("name")).alias("hit")), "probed-urls"
    )
    hits = probed.where("hit IS NOT NULL").join(names, F.col("hit") == F.col("listed"), "left")
    turned_away = probed.where("hit IS NULL").withColumn("listed", F.lit(None).cast("string"))
    judged = hits.unionByName(turned_away)
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    found = F.when(F.col("listed").isNotNull(), "block").otherwise("allow")
    return judged.select(
        F.col("id").alias(id_column), "host", "path", rule["rule"].alias("rule"), F.coalesce(rule["verdict"], found).alias("verdict")
    )
