"""Licence scan: ordered signature rules over the words of each text.

A rule is a regular expression over lower-case words joined by single
spaces. `@` marks its keyword: a rule is only tried where that word stands,
so the expressions never run over whole texts. Detections are word
intervals; where one contains another, the better tier wins, then the longer
interval, then the earlier rule.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.llm.license_rules import BASE_PHRASES, TIERS
from visitlens.llm.text import words

# How far a detection of each tier settles the licence of a text.
TIER_SCORE = {1: 1.0, 2: 0.8, 3: 0.4}


def rule_rows() -> list[tuple[int, int, bool, str, str, str]]:
    """(number, tier, base, label, keyword, pattern) of every rule, in order."""
    listed = [(1, True, label, phrase) for label, phrase in BASE_PHRASES]
    for tier, lines in TIERS.items():
        for line in lines.strip().splitlines():
            label, pattern = line.split(" = ")
            listed.append((tier, False, label.strip(), pattern.strip()))
    return [
        (i, tier, base, label, re.search(r"@([a-z0-9]+)", pattern)[1], f" {pattern}(?= )")
        for i, (tier, base, label, pattern) in enumerate(listed)
    ]


def _reach(expression: str) -> int:
    """The most spaces that an expression can match; a gap of n characters may hold every second one."""
    gaps = re.findall(r"\.\{\d+,(\d+)\}", expression)
    return expression.count(" ") + sum((int(n) + 1) // 2 for n in gaps)


# Words of context kept before a keyword, and from it on. No rule reaches further.
BEFORE, AFTER = (max(_reach(row[5].removesuffix("(?= )").strip().split("@")[side]) for row in rule_rows()) + side for side in (0, 1))


def rule_table(spark: SparkSession) -> DataFrame:
    """The rules as a table; its size is that of the list in this package."""
    names = ("rule", "tier", "base", "label", "keyword", "pattern")
    rows = [F.struct(*(F.lit(v).alias(n) for n, v in zip(names, row))) for row in rule_rows()]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _contexts(tokens: Column, keywords: list[str]) -> Column:
    """One (position, keyword, context) for each keyword in a text.

    The context is the neighbouring words, the keyword marked with `@`.
    """
    places = F.array_compact(F.transform(tokens, lambda w, i: F.when(w.isin(keywords), i)))

    def context(i: Column) -> Column:
        ahead = F.slice(tokens, F.greatest(i - BEFORE, F.lit(0)) + 1, F.least(i, F.lit(BEFORE)))
        rest = F.array_join(F.slice(tokens, i + 1, AFTER), " ")
        return F.struct(
            i.alias("at"),
            F.get(tokens, i).alias("keyword"),
            F.concat(F.lit(" "), F.array_join(F.transform(ahead, lambda w: F.concat(w, F.lit(" "))), ""), F.lit("@"), rest, F.lit(" ")).alias("context"),
        )

    return F.transform(places, context)


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def detections(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every place where a rule fits, with `kept` false where a better one covers it.

    Columns: row (one per input row), the id, n_words, label, tier, base,
    first (start, in words from 0), last (end, exclusive) and kept. A row
    without a detection appears once, with a null label. A null or empty text
    has no words. Repeated rows are scanned one by one.
    """
    rules = rule_table(docs.sparkSession)
    keywords = sorted({row[4] for row in rule_rows()})
    split = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), words(F.col(text_column)).alias("words")
    )
    places = split.select(
        "row", "id", F.size("words").alias("n_words"), F.explode_outer(_contexts(F.col("words"), keywords)).alias("p")
    ).select("row", "id", "n_words", "p.*")
    found = (
        places.join(F.broadcast(rules), "keyword", "left")
        .withColumn("match", F.expr("regexp_extract(context, pattern, 0)"))
        .withColumn("hit", F.coalesce(F.length("match") > 0, F.lit(False)))
    )
    lead = _spaces(F.substring_index("match", "@", 1)) - 1
    first = F.when(F.col("hit"), F.col("at") - lead)
    spans = found.select(
        "row",
        "id",
        "n_words",
        F.when(F.col("hit"), F.col("label")).alias("label"),
        F.when(F.col("hit"), F.col("tier")).alias("tier"),
        (F.col("hit") & F.col("base")).alias("base"),
        "rule",
        first.alias("first"),
        (first + _spaces(F.col("match"))).alias("last"),
    )
    return spans.withColumn("kept", F.col("label").isNotNull() & (F.col("base") | ~_covered())).drop("rule").withColumnRenamed(
        "id", id_column
    )


def _covered() -> Column:
    """Whether a better detection contains this one, or lies inside it."""
    before = Window.partitionBy("row").orderBy("first", F.desc("last"), "tier", "rule")
    after = Window.partitionBy("row").orderBy(F.desc("first"), "last", F.desc("tier"), F.desc("rule"))
    covered = F.lit(False)
    for tier in TIERS:
        end = F.when(F.col("tier") == tier, F.col("last"))
        around = F.max(end).over(before.rowsBetween(Window.unboundedPreceding, -1)) >= F.col("last")
        inside = F.min(end).over(after.rowsBetween(Window.unboundedPreceding, -1)) <= F.col("last")
        covered = covered | F.coalesce((F.col("tier") >= tier) & around, F.lit(False))
        covered = covered | F.coalesce((F.col("tier") > tier) & inside, F.lit(False))
    return covered


def license_labels(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its licence labels and where the base phrases stand.

    `labels` holds the kept detections' labels and every base phrase's;
    `score` is that of the best tier kept, 0 without any.
    """
    base, kept = F.col("base"), F.col("kept")
    score = F.lit(0.0)
    for tier, value in TIER_SCORE.items():
        score = F.when(F.col("tier") == tier, value).otherwise(score)
    joined = lambda when: F.array_join(F.array_sort(F.collect_set(F.when(when, F.col("label")))), ",")
    return (
        detections(docs, id_column, text_column)
        .groupBy("row", id_column)
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.count_if(base).alias("n_base"),
            F.min(F.when(base, F.col("first"))).cast("long").alias("first_word"),
            F.max(F.when(base, F.col("first"))).cast("long").alias("last_word"),
            joined(base).alias("base_labels"),
            joined(kept).alias("labels"),
            F.coalesce(F.max(F.when(kept, score)), F.lit(0.0)).alias("score"),
        )
        .drop("row")
    )
