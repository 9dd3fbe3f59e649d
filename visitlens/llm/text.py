"""Words of a text as Spark columns."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# What separates words: ASCII other than letters and digits. Everything
# beyond ASCII belongs to a word.
WORD_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """Lower-cases A to Z and leaves every other letter alone; null stays null."""
    slow = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(slow)


def words(text: Column) -> Column:
    """The lower-cased words of a text in order; a null text has none.

    Splitting at the gaps costs a fifth of extracting each match, since the
    latter copies the whole text once per match.
    """
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), WORD_GAP), "")
