"""Column expressions for splitting text the way the log and catalog formats need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal integer with no spaces; casts alone also accept padded text.
_SIGNED_INTEGER = r"^[+-]?[0-9]+\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keep_empty(text: Column | str, sep: str, limit: int = -1) -> Column:
    """Split on a literal one-character separator, keeping every empty piece."""
    return F.split(col_of(text), _regex_literal(sep), limit)


def split_drop_trailing(text: Column | str, sep: str, limit: int = -1) -> Column:
    """Split on a literal separator, dropping trailing empty pieces.

    Trailing separators are stripped first, so `a,b,,` gives two pieces and
    `a, b, ` keeps its last piece ` `.
    """
    stripped = F.regexp_replace(col_of(text), _regex_literal(sep) + r"+\z", "")
    return F.split(stripped, _regex_literal(sep), limit)


def to_long_strict(text: Column | str) -> Column:
    """Read a signed decimal integer that fits 64 bits, else null."""
    c = col_of(text)
    return F.when(c.rlike(_SIGNED_INTEGER), c.try_cast("long"))


def is_long_text(text: Column | str) -> Column:
    """True when the text is a signed decimal integer fitting 64 bits."""
    return F.coalesce(to_long_strict(text).isNotNull(), F.lit(False))


def after_first(text: Column | str, marker: str) -> Column:
    """The text after the first occurrence of `marker`, or null without it."""
    c = col_of(text)
    pos = F.instr(c, marker)
    return F.when(pos > 0, F.substr(c, pos + F.lit(len(marker))))


def strip_spaces(text: Column | str) -> Column:
    """Remove every U+0020 space character."""
    return F.replace(col_of(text), F.lit(" "), F.lit(""))


def _regex_literal(sep: str) -> str:
    if len(sep) != 1:
        raise ValueError("separator must be one character")
    return "\\" + sep if sep in r".[]{}()\*+-?^$|/" else sep
