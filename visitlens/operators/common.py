"""Small shared pieces of the operators."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame


class Parsed(NamedTuple):
    """Rows an operator produced and the input rows it rejected, with a reason."""

    rows: DataFrame
    rejects: DataFrame


class RejectedInput(ValueError):
    """Raised in strict mode when an input row cannot be used."""


def strict(parsed: Parsed, what: str) -> Parsed:
    """Fails when any row was rejected, naming the first reason found."""
    first = parsed.rejects.limit(1).collect()
    if first:
        raise RejectedInput(f"{what}: rejected input ({first[0]['reason']})")
    return parsed
