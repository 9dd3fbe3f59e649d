"""IPv4 address expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitlens.functions.text import col_of

_DOTTED_QUAD = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"


def ipv4_number(ip: Column | str) -> Column:
    """a*16777216 + b*65536 + c*256 + d of a dotted quad, null when invalid.

    Valid means four dot-separated groups of one to three decimal digits,
    each 0 to 255; IPv6, `-` and out-of-range octets are null.
    """
    c = col_of(ip)
    parts = F.split(c, r"\.")
    octets = [F.get(parts, i).try_cast("long") for i in range(4)]
    in_range = octets[0] <= 255
    for o in octets[1:]:
        in_range = in_range & (o <= 255)
    number = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(c.rlike(_DOTTED_QUAD) & in_range, number)
