"""Page-URL expressions: content-page tests and resource type / id parsing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitlens.functions.text import after_first, col_of, split_drop_trailing, to_long_strict


def is_content_url(url: Column | str, markers: tuple[str, ...]) -> Column:
    """True when the URL contains any marker, anywhere, case-sensitively."""
    u = col_of(url)
    return reduce(lambda a, b: a | b, [u.contains(m) for m in markers])


def site_path(url: Column | str, domain: str) -> Column:
    """Everything after the first occurrence of the domain."""
    return after_first(url, domain)


def resource_parts(path: Column | str) -> tuple[Column, Column, Column]:
    """(source_type, source_id, ok) of a site-relative path.

    The path is split on `/` with trailing empty pieces dropped. Fewer than
    two pieces give ('', 0); otherwise piece 1 is the type and piece 2 the id,
    and a missing or non-integer id gives a null id and ok false.
    """
    pieces = split_drop_trailing(path, "/")
    enough = F.size(pieces) >= 2
    id_value = to_long_strict(F.get(pieces, 2))
    source_type = F.when(enough, F.get(pieces, 1)).otherwise(F.lit(""))
    source_id = F.when(enough, id_value).otherwise(F.lit(0).cast("long"))
    ok = F.when(enough, id_value.isNotNull()).otherwise(F.lit(True))
    return source_type, source_id, ok


def cms_parts(url: Column | str, prefix: str) -> tuple[Column, Column, Column]:
    """(has_prefix, cms_type, cms_id) of a page that follows a fixed prefix.

    Without the prefix both parts are null. Otherwise the rest is split on
    `/` with trailing empty pieces dropped: fewer than two pieces give
    ('', 0), else pieces 0 and 1 are type and id (null when not an integer).
    """
    u = col_of(url)
    rest = after_first(u, prefix)
    has_prefix = rest.isNotNull()
    pieces = split_drop_trailing(rest, "/")
    enough = F.size(pieces) >= 2
    cms_type = F.when(has_prefix, F.when(enough, F.get(pieces, 0)).otherwise(F.lit("")))
    cms_id = F.when(has_prefix, F.when(enough, to_long_strict(F.get(pieces, 1))).otherwise(F.lit(0).cast("long")))
    return has_prefix, cms_type, cms_id
