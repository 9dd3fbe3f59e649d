"""Time expressions for access-log lines.

Every expression here is independent of the session time zone: the log time
carries its own offset, and local rendering goes through zoneless timestamps
converted with an explicit zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitlens.functions.text import col_of

# English month abbreviations as they appear in access-log times.
MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
# Strict shape of a bracketed log time: `dd/MMM/yyyy:HH:mm:ss +hhmm`.
LOG_TIME_SHAPE = rf"^[0-9]{{2}}/({MONTHS})/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}}\z"
LOG_TIME_PATTERN = "dd/MMM/yyyy:HH:mm:ss Z"


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def bracket_text(time_text: Column | str) -> Column:
    """The text between the first `[` and the last `]`, or `''` without both."""
    return F.regexp_extract(col_of(time_text), r"(?s)\[(.*)\]", 1)


def log_epoch_millis(time_text: Column | str) -> Column:
    """Epoch milliseconds of a bracketed log time, 0 when it cannot be read.

    The shape check rejects what the lenient parser would accept (lower-case
    months, one-digit days); the strict parser rejects impossible dates.
    """
    inner = bracket_text(time_text)
    parsed = F.try_to_timestamp(inner, F.lit(LOG_TIME_PATTERN))
    return F.coalesce(F.when(inner.rlike(LOG_TIME_SHAPE), F.unix_millis(parsed)), F.lit(0).cast("long"))


def local_wall_time(epoch_ms: Column | str, zone: str) -> Column:
    """Zoneless timestamp of the instant `epoch_ms` seen at `zone`, whole seconds."""
    ms = col_of(epoch_ms)
    secs = F.floor(ms / F.lit(1000))
    utc_wall = F.timestamp_add("SECOND", secs, _epoch_ntz())
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def local_time_text(epoch_ms: Column | str, zone: str) -> Column:
    """`yyyy-MM-dd HH:mm:ss` text of the instant at `zone`.

    The zoneless value is cast to text rather than formatted: formatting
    goes through the session zone, which shifts wall times that fall in a
    daylight-saving gap of that zone.
    """
    return local_wall_time(epoch_ms, zone).cast("string")


def minute_of_day(local_time: Column | str) -> Column:
    """hour * 60 + minute read from characters 12-13 and 15-16 of a local time."""
    t = col_of(local_time)
    hour = F.substring(t, 12, 2).try_cast("long")
    minute = F.substring(t, 15, 2).try_cast("long")
    return hour * F.lit(60) + minute


def day_key(local_time: Column | str) -> Column:
    """`yyyyMMdd` from the first ten characters of a local time."""
    return F.replace(F.substring(col_of(local_time), 1, 10), F.lit("-"), F.lit(""))


def day_text(local_time: Column | str) -> Column:
    """`yyyy-MM-dd` from the first ten characters of a local time."""
    return F.substring(col_of(local_time), 1, 10)


def wall_seconds(local_time: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a local wall-clock text.

    Computed from the text's fields, so gaps between two local times do not
    depend on the session zone's daylight-saving rules.
    """
    t = col_of(local_time)
    days = F.datediff(F.to_date(F.substring(t, 1, 10), "yyyy-MM-dd"), F.lit("1970-01-01").cast("date"))
    hms = (
        F.substring(t, 12, 2).try_cast("long") * 3600
        + F.substring(t, 15, 2).try_cast("long") * 60
        + F.substring(t, 18, 2).try_cast("long")
    )
    return days.cast("long") * F.lit(86400) + hms


def epoch_zero_text(zone: str) -> str:
    """Local text of epoch 0 at a zone, the time given to unreadable lines."""
    from datetime import datetime, timedelta, timezone

    sign = -1 if zone.startswith("-") else 1
    if zone[:1] in "+-" and ":" in zone:
        hours, minutes = zone[1:].split(":")
        offset = timedelta(hours=int(hours), minutes=int(minutes)) * sign
        return (datetime(1970, 1, 1, tzinfo=timezone.utc) + offset).strftime("%Y-%m-%d %H:%M:%S")
    if zone.upper() in ("UTC", "Z", "GMT"):
        return "1970-01-01 00:00:00"
    from zoneinfo import ZoneInfo

    return datetime(1970, 1, 1, tzinfo=timezone.utc).astimezone(ZoneInfo(zone)).strftime("%Y-%m-%d %H:%M:%S")
