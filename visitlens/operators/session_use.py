"""What happens within visitor sessions: load, watching time and course paths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.functions.timefmt import wall_seconds
from visitlens.operators.audiences import course_lessons
from visitlens.operators.sessions import session_seconds
from visitlens.session import broadcast_if_small, checkpointed
from visitlens.settings import SITE, Site

# A video's name ends in its length, as minutes and seconds.
_LENGTH = r"\(([0-9]{2}):([0-9]{2})\)\z"


def concurrent_visitors(sessions: DataFrame) -> DataFrame:
    """Sessions open in each clock minute, as local `yyyy-MM-dd HH:mm`.

    Sessions that open and close in the same minutes are counted first, so
    that only distinct spans are spread over their minutes.
    """
    minute = lambda time: F.floor(wall_seconds(time) / 60)
    spans = sessions.groupBy(minute("session_start").alias("first"), minute("session_end").alias("last")).agg(F.count(F.lit(1)).alias("n"))
    open_ = spans.select(F.explode(F.sequence("first", "last")).alias("m"), "n").groupBy("m").agg(F.sum("n").alias("visitors"))
    text = F.timestamp_add("MINUTE", F.col("m"), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")).cast("string")
    return open_.select(F.substring(text, 1, 16).alias("minute"), "visitors")


def video_lengths(lessons: DataFrame) -> DataFrame:
    """The length in seconds of each video whose name gives one; of several the greatest."""
    part = lambda i: F.regexp_extract("name", _LENGTH, i).cast("long")
    named = lessons.where(F.col("name").rlike(_LENGTH))
    return named.groupBy(F.col("video_url").alias("url")).agg(F.max(part(1) * 60 + part(2)).alias("length_seconds"))


def _type(url: str) -> Column:
    """The resource type of a site-relative URL."""
    return F.split_part(url, F.lit("/"), F.lit(2))


def video_watch_time(visits: DataFrame, lessons: DataFrame, site: Site = SITE) -> DataFrame:
    """Per video of known length: visits, those followed by another page, and the time until then.

    The page that ends a visit is the visitor's next active second in the
    same session, which is known without sorting anyone's visits.
    """
    per_url, seconds = session_seconds(visits, site)
    lengths, _ = broadcast_if_small(checkpointed(video_lengths(lessons), "video_lengths"))
    seen = per_url.where(_type("url") == "video").join(lengths, "url").select("ip", "secs", "url", "length_seconds")
    ends = seconds.where(~F.col("starts")).select("ip", F.col("prev_secs").alias("secs"), (F.col("secs") - F.col("prev_secs")).alias("gap"))
    timed = seen.join(ends, ["ip", "secs"], "left")
    return timed.groupBy("url", "length_seconds").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count("gap").alias("measured"),
        F.coalesce(F.sum(F.when(F.col("gap").isNotNull(), F.least("gap", "length_seconds"))), F.lit(0)).alias("watched_seconds"),
        F.count(F.when(F.col("gap") >= F.col("length_seconds"), 1)).alias("finished"),
    )


def course_sequences(visits: DataFrame, lessons: DataFrame, site: Site = SITE) -> DataFrame:
    """Each session's courses in time order, as one set of courses per active second.

    Several seconds on the same single course count as one: a path never
    names a course twice in a row, so it can't tell them apart.
    """
    per_url, seconds = session_seconds(visits, site)
    side, _ = broadcast_if_small(checkpointed(course_lessons(lessons), "course_lessons"))
    taken = per_url.where(_type("url").isin(*site.lesson_types)).join(side, "url")
    sets = taken.groupBy("ip", "secs").agg(F.array_sort(F.collect_set("course_url")).alias("courses"))
    steps = sets.join(seconds.select("ip", "secs", "start_secs"), ["ip", "secs"]).groupBy("ip", "start_secs")
    ordered = steps.agg(F.array_sort(F.collect_list(F.struct("secs", "courses"))).alias("steps")).select(F.col("steps.courses").alias("steps"))
    repeats = lambda s, i: (i > 0) & (F.size(s) == 1) & F.get("steps", i - 1).eqNullSafe(s)
    return ordered.select(F.filter("steps", lambda s, i: ~repeats(s, i)).alias("sequence"))


def frequent_course_paths(sequences: DataFrame, share: float = 0.003) -> DataFrame:
    """Orders of courses that at least `share` of the sessions follow, of any length."""
    from pyspark.ml.fpm import PrefixSpan

    sequences = checkpointed(sequences, "course_sequences")
    sessions = sequences.count()
    # The miner's own bound is rounded, so the exact one is applied after it.
    miner = PrefixSpan(minSupport=share * (1 - 1e-9), maxPatternLength=2**31 - 1, sequenceCol="sequence")
    found = miner.findFrequentSequentialPatterns(sequences).where(F.col("freq") >= F.lit(share * sessions * (1 - 1e-12)))
    single = F.forall("sequence", lambda s: F.size(s) == 1)
    paths = found.where(single).select(F.flatten("sequence").alias("path"), F.col("freq").alias("sessions"))
    moves = F.size(F.filter("path", lambda c, i: (i > 0) & (F.get("path", i - 1) == c))) == 0
    return paths.where(moves).select("path", "sessions", (F.col("sessions") / F.lit(float(max(sessions, 1)))).alias("share"))
