"""Typed visit tables built from the parsed log.

A visit is a content-page line with traffic other than `0`. Its resource
type and id come from the page path, its city from the address ranges, and
its local time and minute of day from the line's own time. A visit whose id
or traffic cannot be read is blanked, as a whole, by default; the same
condition drives the quarantine and the per-line outcome accounting, so the
three always agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions.text import is_long_text, to_long_strict
from visitlens.functions.timefmt import day_key, local_time_text, log_epoch_millis, minute_of_day
from visitlens.functions.urls import cms_parts, is_content_url, resource_parts, site_path
from visitlens.operators.common import Parsed
from visitlens.operators.fields import SHORT_LINE, tokenized
from visitlens.operators.geo import attach_city
from visitlens.settings import SITE, Site

VISIT_COLUMNS = ("url", "source_type", "source_id", "traffic", "ip", "city", "time", "minute")
DAILY_COLUMNS = ("url", "cms_type", "cms_id", "traffic", "ip", "city", "time", "day")

BAD_ID = "bad_id"
BAD_TRAFFIC = "bad_traffic"
MISSING_PREFIX = "missing_prefix"
BAD_CMS_ID = "bad_cms_id"


def _typed(fields: DataFrame, site: Site, keep_short: bool = False) -> DataFrame:
    """Content visits with every conversion done, blank or not.

    With `keep_short`, short lines pass through too (their conversions are
    null), so one pass can also collect the rejects.
    """
    content = (F.col("traffic") != F.lit("0")) & is_content_url("url", site.content_markers)
    kept = fields.filter(F.col("short") | content if keep_short else content)
    path = site_path("url", site.domain)
    source_type, source_id, ok = resource_parts(path)
    local_time = local_time_text(log_epoch_millis("time"), site.zone)
    return kept.select(
        *[c for c in kept.columns if c not in ("url", "traffic", "time")],
        path.alias("path"),
        source_type.alias("source_type"),
        source_id.alias("source_id"),
        (~ok).alias("bad_id"),
        to_long_strict("traffic").alias("traffic_value"),
        (~is_long_text("traffic")).alias("bad_traffic"),
        local_time.alias("local_time"),
    )


def visits_with_source(
    access_log: DataFrame, segments: DataFrame, site: Site = SITE, keep_short: bool = False
) -> DataFrame:
    """Visits plus log_file, line_no and whether the row was blanked.

    Blank rows are ('', '', 0, 0, '', '', '', 0). With `keep_short`, short
    lines come along with null visit columns, `short` true and their text in
    `line`.
    """
    tok = tokenized(access_log, site)
    if not keep_short:
        tok = tok.filter(~F.col("short"))
    typed = _typed(tok, site, keep_short)
    placed = attach_city(typed, segments)
    blank = F.col("bad_id") | F.col("bad_traffic")
    is_short = F.col("short")

    def keep(value, default):
        chosen = F.when(blank, F.lit(default)).otherwise(value)
        return F.when(~is_short, chosen) if keep_short else chosen

    extra = [is_short.alias("short"), F.when(is_short, F.col("line")).alias("line")] if keep_short else []
    return placed.select(
        "log_file",
        "line_no",
        keep(F.col("path"), "").alias("url"),
        keep(F.col("source_type"), "").alias("source_type"),
        keep(F.col("source_id"), 0).cast("long").alias("source_id"),
        keep(F.col("traffic_value"), 0).cast("long").alias("traffic"),
        keep(F.col("ip"), "").alias("ip"),
        keep(F.col("city"), "").alias("city"),
        keep(F.col("local_time"), "").alias("time"),
        keep(minute_of_day("local_time"), 0).cast("long").alias("minute"),
        (blank & ~is_short if keep_short else blank).alias("blank"),
        *extra,
    )


def visits(access_log: DataFrame, segments: DataFrame, site: Site = SITE, keep_malformed: bool = True) -> DataFrame:
    """The typed visit table, one row per content visit, blanks included.

    Without `keep_malformed`, visits that would be blanked are left out;
    `rejected_visits` lists them with the reason.
    """
    rows = visits_with_source(access_log, segments, site)
    return (rows if keep_malformed else rows.filter(~F.col("blank"))).select(*VISIT_COLUMNS)


def malformed_visits(access_log: DataFrame, site: Site = SITE) -> DataFrame:
    """Visits that get blanked, with the source line and which conversion failed."""
    tok = tokenized(access_log, site).filter(~F.col("short"))
    typed = _typed(tok, site)
    return typed.filter(F.col("bad_id") | F.col("bad_traffic")).select(
        "log_file", "line_no", "line", "bad_id", "bad_traffic"
    )


def rejected_visits(access_log: DataFrame, site: Site = SITE) -> DataFrame:
    """The malformed visits with a reason: a bad id comes before bad traffic."""
    reason = F.when(F.col("bad_id"), BAD_ID).otherwise(BAD_TRAFFIC)
    return malformed_visits(access_log, site).select("log_file", "line_no", "line", reason.alias("reason"))


def reject_log_lines(access_log: DataFrame, site: Site = SITE) -> DataFrame:
    """Short lines and lines whose visit would be blanked, with a reason."""
    typed = _typed(tokenized(access_log, site), site, keep_short=True)
    reason = F.when(F.col("short"), SHORT_LINE).when(F.col("bad_id"), BAD_ID).when(F.col("bad_traffic"), BAD_TRAFFIC)
    return typed.select("log_file", "line_no", "line", reason.alias("reason")).filter(F.col("reason").isNotNull())


def line_outcomes(access_log: DataFrame, site: Site = SITE) -> DataFrame:
    """Each line's first applicable outcome, in a single pass over the log."""
    tok = tokenized(access_log, site)
    path = site_path("url", site.domain)
    _, _, ok = resource_parts(path)
    outcome = (
        F.when(F.col("short"), F.lit(SHORT_LINE))
        .when(F.col("traffic") == F.lit("0"), F.lit("zero_traffic"))
        .when(~is_content_url("url", site.content_markers), F.lit("not_content"))
        .when(~ok | ~is_long_text("traffic"), F.lit("malformed"))
        .otherwise(F.lit("visit"))
    )
    return tok.select("log_file", "line_no", outcome.alias("outcome"))


def line_outcome_counts(access_log: DataFrame, site: Site = SITE) -> DataFrame:
    return line_outcomes(access_log, site).groupBy("outcome").agg(F.count(F.lit(1)).alias("lines"))


def daily_visits(cleaned: DataFrame, segments: DataFrame, site: Site = SITE) -> Parsed:
    """Day-keyed visits of the cleaned log, keeping the full page URL.

    Rows without the fixed site prefix, or whose traffic or id cannot be
    read, are rejected with a reason instead of blanked.
    """
    has_prefix, cms_type, cms_id = cms_parts("url", site.cms_prefix)
    typed = cleaned.select(
        "*",
        has_prefix.alias("has_prefix"),
        cms_type.alias("cms_type"),
        cms_id.alias("cms_id"),
        to_long_strict("traffic").alias("traffic_value"),
    )
    reason = (
        F.when(~F.col("has_prefix"), F.lit(MISSING_PREFIX))
        .when(F.col("traffic_value").isNull(), F.lit(BAD_TRAFFIC))
        .when(F.col("cms_id").isNull(), F.lit(BAD_CMS_ID))
    )
    flagged = typed.withColumn("reason", reason)
    good = flagged.filter(F.col("reason").isNull())
    rows = attach_city(good, segments).select(
        "url",
        "cms_type",
        "cms_id",
        F.col("traffic_value").alias("traffic"),
        "ip",
        "city",
        "time",
        day_key("time").alias("day"),
    )
    rejects = flagged.filter(F.col("reason").isNotNull()).select("time", "url", "traffic", "ip", "reason")
    return Parsed(rows, rejects)
