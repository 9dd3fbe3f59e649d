"""Access-log analytics for a course web site, built on Spark DataFrames.

Raw log lines become typed visits; addresses resolve to cities through an
IPv4 range table; visits join the crawled course and lesson catalogs; and
reports count visits by minute of day, city and course label. Operators
are DataFrame-to-DataFrame functions made of Spark's built-in expressions.
"""

from visitlens.settings import SITE, Site

__all__ = ["SITE", "Site"]
