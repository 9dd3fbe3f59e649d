"""Document fingerprints from spot signatures.

A spot is a common word (an anchor) with the chain of content words that
follows it. Common words are frequent in running prose and rare in menus and
tables, so that spots describe the prose of a page. A fingerprint is the set
of a text's spots; two texts are as alike as the Jaccard of their sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.llm.text import words

# Frequent short words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from has have he in is it its of on or that the this to was were with "
    "aber als am auch auf aus bei das dem den der des die ein eine er es für im in ist mit nicht sich sie und von zu "
    "au aux avec ce dans de des du elle en est et il la le les mais ne ou par pas pour que qui se sur un une "
    "al como con de del el en es la las lo los más no o para pero por que se su un una y"
)
# Content words in a chain.
CHAIN = 2
# Of the other words, one in this many also anchors a chain, so that tables
# and lists, which have no common words, have spots too.
RARE_ANCHOR = 16


def spot_signatures(docs: DataFrame, text_column: str, name: str) -> DataFrame:
    """Adds `name`, the sorted distinct spots of a text as 32-bit integers.

    The start of a text anchors a chain too, so that only texts without a
    word (null, empty, punctuation) have no spots. Chains at the end of a text
    are as long as its words allow.
    """
    common = sorted(set(ANCHORS.split()))
    tokens, content = f"{name}_words", f"{name}_content"

    def entry(word: Column, i: Column) -> Column:
        before = F.get(F.col(tokens), i - 1)
        anchored = before.isin(common) | (F.pmod(F.xxhash64(before), F.lit(RARE_ANCHOR)) == 0)
        anchor = F.when(i == 0, F.lit(0).cast("long")).when(anchored, F.xxhash64(before))
        return F.when(~word.isin(common) | (i == 0), F.struct(F.xxhash64(word).alias("word"), anchor.alias("anchor")))

    def spot(e: Column, i: Column) -> Column:
        chain = [F.get(F.col(content), i + k)["word"] for k in range(1, CHAIN)]
        return F.when(e["anchor"].isNotNull(), F.hash(e["anchor"], e["word"], *chain))

    return (
        docs.withColumn(tokens, words(F.col(text_column)))
        .withColumn(content, F.array_compact(F.transform(tokens, entry)))
        .withColumn(name, F.array_sort(F.array_distinct(F.array_compact(F.transform(content, spot)))))
        .drop(tokens, content)
    )


def fingerprint(spots: Column) -> Column:
    """The spots as text: eight hexadecimal digits each, in order."""
    digits = F.transform(spots, lambda s: F.lpad(F.hex(s.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0"))
    return F.lower(F.array_join(digits, ""))


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """The Jaccard of two spot sets; 1 for two empty ones.

    The ratio of their sizes bounds it from above: pairs that cannot reach
    `least` are not intersected and count as 0.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return F.when(large == 0, 1.0).when(small < large * least, 0.0).otherwise(common / (small + large - common))
