"""Finds benchmark passages inside documents.

A benchmark item is a series of windows: ten consecutive words, or the whole
item where it has fewer. A window can only occur where its rarest word
occurs, so that one word is its join prefix. Windows of an item that share
the same rarest word travel as one anchor with the words around it, and a
match is verified word by word outwards from the anchor. Documents are read
twice: once to count the benchmark's words, once to search.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.llm.text import words
from visitlens.session import checkpointed

# Anchors searched for at once, each with fewer than two windows of words. A
# larger benchmark takes several passes over the documents.
ANCHORS_PER_PASS = 50_000
# Most words whose counts are gathered through a broadcast; with more, all
# words are counted before the join.
VOCABULARY_LIMIT = 500_000


def word_counts(docs_words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(word, n): how often each vocabulary word occurs in a column `words`."""
    single = docs_words.select(F.explode("words").alias("word"))
    if vocabulary.count() <= VOCABULARY_LIMIT:
        single = single.join(F.broadcast(vocabulary), "word", "left_semi")
        return single.groupBy("word").agg(F.count("*").alias("n"))
    return single.groupBy("word").agg(F.count("*").alias("n")).join(vocabulary, "word", "left_semi")


def anchors(items: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """The rarest word of every window with its neighbourhood.

    Columns: word, item, length (of a window), left (the item's words before
    the anchor, nearest first) and right (those after it), as far as windows
    around this anchor reach.
    """
    placed = items.select("item", F.size("words").alias("size"), F.posexplode("words").alias("at", "word"))
    ranked = (
        placed.join(counts, "word", "left")
        .groupBy("item", "size")
        .agg(F.array_sort(F.collect_list(F.struct("at", F.coalesce("n", F.lit(0)).alias("n"), "word"))).alias("places"))
        .withColumn("length", F.least("size", F.lit(window)))
        .withColumn("ranks", F.transform("places", lambda p: F.struct(p["n"], p["word"], p["at"])))
    )
    starts = F.sequence(F.lit(0), F.col("size") - F.col("length"))
    rarest = F.transform(starts, lambda s: F.struct(s.alias("start"), F.array_min(F.slice("ranks", s + 1, F.least("length", F.size("ranks")))).alias("rank")))
    reach = (
        ranked.select("item", "length", F.inline(rarest))
        .groupBy("item", "length", F.col("rank.at").alias("at"), F.col("rank.word").alias("word"))
        .agg(F.min("start").alias("first"), (F.max("start") + F.col("length")).alias("end"))
    )
    return reach.join(items, "item").select(
        "word",
        "item",
        "item_id",
        "length",
        F.reverse(F.slice("words", F.col("first") + 1, F.col("at") - F.col("first"))).alias("left"),
        F.slice("words", F.col("at") + 2, F.col("end") - F.col("at") - 1).alias("right"),
    )


def _agreeing(a: Column, b: Column) -> Column:
    """How many words two arrays have in common from their start."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    differs = F.array_position(same, False)
    return F.when(differs == 0, F.least(F.size(a), F.size(b))).otherwise(differs - 1)


def _places(wanted: list[str], window: int) -> Column:
    """Where a document's `words` are among the wanted ones, with the words around.

    One (word, at, doc_left, doc_right) each; doc_left starts with the nearest.
    """
    listed = ",".join(f"'{word}'" for word in wanted)  # words hold no quotes
    places = F.expr(f"array_compact(transform(words, (w, i) -> if(w in ({listed}), i, null)))") if wanted else F.array().cast("array<int>")
    reach = window - 1

    def around(i: Column) -> Column:
        return F.struct(
            F.get("words", i).alias("word"),
            i.alias("at"),
            F.reverse(F.slice("words", F.greatest(i - reach, F.lit(0)) + 1, F.least(i, F.lit(reach)))).alias("doc_left"),
            F.slice("words", i + 2, reach).alias("doc_right"),
        )

    return F.transform(places, around)


def _matches(split: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """Stretches of each document that hold whole windows: start and end, in words.

    `split` has a row per document: row, id and words. Documents without a
    match keep rows whose end is null.
    """
    names = [r["word"] for r in wanted.select("word").distinct().collect()]
    near = split.select("row", "id", F.size("words").alias("n_words"), F.explode_outer(_places(names, window)).alias("p")).select("row", "id", "n_words", "p.*")
    room = F.least(F.size("left"), F.size("doc_left")) + 1 + F.least(F.size("right"), F.size("doc_right"))
    run = near.join(F.broadcast(wanted), "word", "left").select(
        "*",
        F.when(room >= F.col("length"), _agreeing(F.col("left"), F.col("doc_left"))).alias("l"),
        F.when(room >= F.col("length"), _agreeing(F.col("right"), F.col("doc_right"))).alias("r"),
    )
    whole = F.col("l") + F.col("r") + 1 >= F.col("length")
    return run.select(
        "row",
        "id",
        "n_words",
        F.when(whole, F.col("item_id")).alias("item_id"),
        (whole & (F.col("length") == window)).alias("passage"),
        F.when(whole, F.col("at") - F.col("l")).alias("start"),
        F.when(whole, F.col("at") + F.col("r") + 1).alias("end"),
    )


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: how many of its words lie in benchmark windows.

    Columns: the id, n_words, n_hit, has_passage (whether a window of full
    length was found, not only short items), and item_ids, the sorted ids (as
    text) of the items found. Items without words match nothing; items that repeat
    an id count once; those without an id count towards n_hit only. Null and
    empty texts have no words. Repeated documents each get a row.
    """
    items = checkpointed(
        benchmark.select(F.monotonically_increasing_id().alias("item"), F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words")).where(
            F.size("words") > 0
        ),
        "benchmark-items",
    )
    texts = docs.select(F.col(text_column).alias("text")).select(words(F.col("text")).alias("words"))
    vocabulary = items.select(F.explode("words").alias("word")).distinct()
    wanted = checkpointed(anchors(items, word_counts(texts, vocabulary), window), "benchmark-anchors")
    passes = wanted.count() // ANCHORS_PER_PASS + 1
    split = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), words(F.col(text_column)).alias("words"))
    if passes > 1:  # row numbers must be the same in every pass
        split = checkpointed(split, "document-words")
    parts = (_matches(split, wanted.where(F.pmod(F.xxhash64("word"), F.lit(passes)) == i), window) for i in range(passes))
    found = reduce(DataFrame.unionByName, parts)
    earlier = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0))))
    return (
        found.withColumn("fresh", F.when(F.col("end").isNotNull(), fresh))
        .groupBy("row", F.col("id").alias(id_column))
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.coalesce(F.sum("fresh"), F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce(F.max("passage"), F.lit(False)).alias("has_passage"),
            F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        )
        .drop("row")
    )
