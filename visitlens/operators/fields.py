"""From raw access-log lines to the cleaned four-field log.

Each line is split on single spaces once; the address, time, traffic and
page URL are read by token position. Short lines are rejected with a reason
rather than failing the job. The two filters run on text, before anything is
converted, so the expensive time parsing only sees content visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions.text import split_keep_empty
from visitlens.functions.timefmt import day_key, local_time_text, log_epoch_millis, minute_of_day
from visitlens.functions.urls import cms_parts, is_content_url, resource_parts, site_path
from visitlens.operators.common import Parsed, strict
from visitlens.settings import SITE, Site

SHORT_LINE = "short_line"


CLEANED_COLUMNS = ("time", "url", "traffic", "ip")
REJECT_COLUMNS = ("log_file", "line_no", "line", "reason")


def scan_lines(access_log: DataFrame) -> DataFrame:
    """Raw lines with where each came from, unchanged and unfiltered."""
    return access_log.select("log_file", "line_no", "line")


def tokenized(access_log: DataFrame, site: Site = SITE) -> DataFrame:
    """Adds the token fields of each line and whether it is too short.

    The split is limited to the tokens read plus one tail, so long user
    agents are not cut into pieces nobody reads. Spaces at the end of a line
    add no tokens. The token array passes through a one-element explode: filters on the fields cannot be pushed
    below it, so the line is split once per row instead of once per
    predicate that reads a token.
    """
    tokens = split_keep_empty(F.rtrim("line"), " ", site.split_limit)
    t0, t1 = site.time_tokens
    with_tokens = access_log.select("*", F.explode(F.array(tokens)).alias("_tokens"))
    return with_tokens.select(
        *[c for c in access_log.columns],
        (F.size("_tokens") < site.min_tokens).alias("short"),
        F.get("_tokens", site.ip_token).alias("ip"),
        F.concat(F.get("_tokens", t0), F.lit(" "), F.get("_tokens", t1)).alias("time"),
        F.get("_tokens", site.traffic_token).alias("traffic"),
        F.replace(F.get("_tokens", site.url_token), F.lit('"'), F.lit("")).alias("url"),
        F.get("_tokens", site.status_token).alias("status"),
    )


def log_fields(access_log: DataFrame, site: Site = SITE, strict_mode: bool = False) -> Parsed:
    """Address, time text, traffic text and page URL of every full line.

    Short lines come back as rejects; with `strict_mode` they fail the call.
    """
    tok = tokenized(access_log, site)
    rows = tok.filter(~F.col("short")).select("log_file", "line_no", "ip", "time", "traffic", "url")
    rejects = tok.filter(F.col("short")).select("log_file", "line_no", "line", F.lit(SHORT_LINE).alias("reason"))
    parsed = Parsed(rows, rejects)
    return strict(parsed, "access log") if strict_mode else parsed


def nonzero_traffic(fields: DataFrame) -> DataFrame:
    """Drops rows whose traffic text is exactly `0`; `00`, `-` and `` stay."""
    return fields.filter(F.col("traffic") != F.lit("0"))


def content_urls(fields: DataFrame, site: Site = SITE) -> DataFrame:
    """Keeps rows whose page URL contains `<domain>/<content type>/` anywhere."""
    return fields.filter(is_content_url("url", site.content_markers))


def content_visits(fields: DataFrame, site: Site = SITE) -> DataFrame:
    """Rows kept by both text filters: content pages with traffic other than `0`."""
    return fields.filter((F.col("traffic") != F.lit("0")) & is_content_url("url", site.content_markers))


def with_epoch_millis(fields: DataFrame) -> DataFrame:
    return fields.withColumn("epoch_ms", log_epoch_millis("time"))


def with_local_time(df: DataFrame, site: Site = SITE) -> DataFrame:
    return df.withColumn("local_time", local_time_text("epoch_ms", site.zone))


def with_minute_of_day(df: DataFrame) -> DataFrame:
    return df.withColumn("minute", minute_of_day("local_time"))


def with_day_key(df: DataFrame) -> DataFrame:
    return df.withColumn("day", day_key("local_time"))


def with_resource(df: DataFrame, site: Site = SITE) -> DataFrame:
    """Adds path, source_type, source_id and ok from the page URL."""
    with_path = df.withColumn("path", site_path("url", site.domain))
    source_type, source_id, ok = resource_parts("path")
    return with_path.select("*", source_type.alias("source_type"), source_id.alias("source_id"), ok.alias("ok"))


def with_cms(df: DataFrame, site: Site = SITE) -> DataFrame:
    """Adds has_prefix, cms_type and cms_id from the fixed site prefix."""
    has_prefix, cms_type, cms_id = cms_parts("url", site.cms_prefix)
    return df.select("*", has_prefix.alias("has_prefix"), cms_type.alias("cms_type"), cms_id.alias("cms_id"))


def clean_outcomes(access_log: DataFrame, site: Site = SITE) -> DataFrame:
    """The lines that cleaning keeps or rejects, with the fields of both kinds.

    Kept ones have `time`, the line's instant rendered at the site's zone,
    `url`, `traffic` and `ip`, and a null `reason`. Rejected ones, the short
    lines, have a reason. Full lines that are no content visits are left out.
    """
    visit = (F.col("traffic") != F.lit("0")) & is_content_url("url", site.content_markers)
    return (
        tokenized(access_log, site)
        .filter(F.col("short") | visit)
        .select(
            "log_file",
            "line_no",
            "line",
            F.when(F.col("short"), SHORT_LINE).alias("reason"),
            local_time_text(log_epoch_millis("time"), site.zone).alias("time"),
            "url",
            "traffic",
            "ip",
        )
    )


def clean_log(access_log: DataFrame, site: Site = SITE) -> Parsed:
    """The cleaned log: `time, url, traffic, ip` of content visits; short lines are rejects."""
    outcomes = clean_outcomes(access_log, site)
    rows = outcomes.filter(F.col("reason").isNull()).select(*CLEANED_COLUMNS)
    return Parsed(rows, outcomes.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS))
