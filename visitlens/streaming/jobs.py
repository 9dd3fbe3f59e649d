"""Structured Streaming jobs over arriving log lines.

Every job reads the log as a file stream and keeps its progress in a
checkpoint folder, so a stopped job resumes where it left off: file sinks
commit each micro-batch exactly once, and report sinks rewrite the whole
(small, bounded) report from the checkpointed aggregation state. The static
lookups — range segments and the course menu — are joined to each batch
as broadcasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.functions.text import is_long_text
from visitlens.functions.timefmt import day_text, local_time_text, log_epoch_millis
from visitlens.functions.urls import resource_parts, site_path
from visitlens.operators.audiences import course_lessons
from visitlens.operators.enrich import enriched_visits, lesson_visits
from visitlens.operators.fields import clean_log, content_visits, tokenized
from visitlens.operators.geo import attach_city
from visitlens.operators.sketches import add_daily_visitors
from visitlens.operators.visits import visits_with_source
from visitlens.session import broadcast_if_small, checkpointed
from visitlens.settings import SITE, Site
from visitlens.sinks.files import read_tab_separated, tab_separated_lines
from visitlens.sinks.versioned import VersionedTable

CLEAN_SCHEMA = "time string, url string, traffic string, ip string"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_MERGE_SESSIONS_EARLY = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keeps large keyed state off the JVM heap when no provider is chosen."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) in (None, ""):
        spark.conf.set(key, _ROCKSDB)


def log_stream(spark: SparkSession, path: str, max_files_per_batch: int | None = None) -> DataFrame:
    """The access log as a stream of files in arrival order."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    return reader.parquet(path)


def _run(writer, once: bool = True):
    query = writer.trigger(availableNow=True).start() if once else writer.start()
    if once:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def stream_clean_log(stream: DataFrame, out: str, checkpoint: str, site: Site = SITE):
    """Writes cleaned lines as tab-separated files; the file sink commits batches once."""
    cleaned = clean_log(stream, site).rows
    writer = (
        tab_separated_lines(cleaned)
        .writeStream.format("text")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(writer)


def read_clean_log(spark: SparkSession, out: str) -> DataFrame:
    return read_tab_separated(spark, out, CLEAN_SCHEMA)


def stream_dedup_log(stream: DataFrame, out: str, checkpoint: str):
    """Passes each (log_file, line_no) once; seen keys live in checkpointed state."""
    use_rocksdb_state(stream.sparkSession)
    passed = stream.dropDuplicates(["log_file", "line_no"])
    writer = (
        passed.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(writer)


def stream_visits(stream: DataFrame, segments: DataFrame, out: str, checkpoint: str, site: Site = SITE):
    """Appends each batch's visits, with their source file and line, to a stored table."""
    rows = visits_with_source(stream, segments, site).drop("blank")
    writer = (
        rows.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(writer)


def _report_writer(report: DataFrame, store: VersionedTable, checkpoint: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        store.commit({"data": batch})

    return (
        report.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )


def stream_minute_city(stream: DataFrame, segments: DataFrame, store: VersionedTable, checkpoint: str, site: Site = SITE):
    """Keeps the minute-city report current; counts live in the checkpointed state."""
    visits = visits_with_source(stream, segments, site)
    report = visits.groupBy("minute", "city").agg(F.count(F.lit(1)).alias("times"))
    return _run(_report_writer(report, store, checkpoint))


def stream_label_city(
    stream: DataFrame, segments: DataFrame, menu: DataFrame, store: VersionedTable, checkpoint: str, site: Site = SITE
):
    """Keeps the label-city report current from streamed visits joined to the static menu."""
    visits = visits_with_source(stream, segments, site).drop("log_file", "line_no", "blank")
    lessons = lesson_visits(enriched_visits(visits, menu), site)
    report = lessons.groupBy("label", "city").agg(F.count(F.lit(1)).alias("times"))
    return _run(_report_writer(report, store, checkpoint))


def _timed_visits(stream: DataFrame, site: Site) -> DataFrame:
    """Well-formed visits with a readable time, as `event_time`."""
    fields = content_visits(tokenized(stream, site).filter(~F.col("short")), site)
    _, _, has_id = resource_parts(site_path("url", site.domain))
    valid = fields.filter(has_id & is_long_text("traffic"))
    timed = valid.withColumn("epoch_ms", log_epoch_millis("time")).filter(F.col("epoch_ms") != 0)
    return timed.withColumn("event_time", F.timestamp_millis("epoch_ms"))


def _event_time(stream: DataFrame, segments: DataFrame, site: Site) -> DataFrame:
    """Timed visits with their city."""
    return attach_city(_timed_visits(stream, site), segments)


def stream_windowed_visits(
    stream: DataFrame,
    segments: DataFrame,
    out: str,
    checkpoint: str,
    window: str = "5 minutes",
    lateness: str = "10 minutes",
    site: Site = SITE,
):
    """Visits per city in event-time windows; lines behind the watermark are dropped.

    Each batch appends the windows that it changed, open ones included;
    `read_windowed_visits` takes the latest count of each.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(out)

    timed = _event_time(stream, segments, site).withWatermark("event_time", lateness)
    counts = timed.groupBy(F.window("event_time", window).alias("w"), "city").agg(F.count(F.lit(1)).alias("visits"))
    rows = counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "city", "visits"
    )
    return _run(rows.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint))


def read_windowed_visits(spark: SparkSession, out: str) -> DataFrame:
    """The latest count of each window and city: counts only grow, so it is the greatest."""
    return spark.read.parquet(out).groupBy("window_start", "window_end", "city").agg(F.max("visits").alias("visits"))


def stream_sessions(
    stream: DataFrame,
    segments: DataFrame,
    out: str,
    checkpoint: str,
    gap: str = "30 minutes",
    lateness: str = "10 minutes",
    site: Site = SITE,
):
    """Visitor sessions as session windows per address, closed by the watermark.

    Sessions that are still open stay in the checkpoint until later lines
    close them. Each task merges its own lines into sessions before the
    shuffle, so a busy address sends sessions rather than lines.
    """
    stream.sparkSession.conf.set(_MERGE_SESSIONS_EARLY, "true")
    timed = _event_time(stream, segments, site).withWatermark("event_time", lateness)
    sessions = timed.groupBy(F.session_window("event_time", gap).alias("s"), "ip").agg(
        F.count(F.lit(1)).alias("visits"), F.min("event_time").alias("first_visit"), F.max("event_time").alias("last_visit")
    )
    rows = sessions.select(
        "ip",
        F.col("s.start").alias("session_start"),
        F.col("s.end").alias("session_end"),
        "first_visit",
        "last_visit",
        "visits",
    )
    writer = (
        rows.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(writer)


def stream_daily_visitors(stream: DataFrame, store: VersionedTable, checkpoint: str, site: Site = SITE):
    """Adds the visitors of new log lines to the stored sketches of their days.

    Adding a visitor twice changes nothing, so a batch that is run again after
    a failure does no harm.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        local = _timed_visits(batch, site).select("ip", day_text(local_time_text("epoch_ms", site.zone)).cast("date").alias("day"))
        store.commit({"data": add_daily_visitors(store.read(), local)})

    return _run(stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint))


def stream_lesson_starts(
    stream: DataFrame, lessons: DataFrame, out: str, checkpoint: str, within: str = "30 minutes", lateness: str = "24 hours", site: Site = SITE
):
    """Matches each opened course page with the first lesson that its visitor starts soon after.

    Lines must arrive in order of `received_at`; those received before their
    time or more than `lateness` after it are ignored. Visits that later lines
    can still match are kept beside the checkpoint, one for each second, and
    searched together with those of the next batch. Each batch appends what it
    changed; `read_lesson_starts` takes the earliest lesson of every page
    visit. A batch that is run again after a failure does no harm.
    """
    pairs = course_lessons(lessons)
    pages = pairs.select("course_url", F.col("course_url").alias("url"), F.lit(False).alias("is_lesson")).distinct()
    listed, _ = broadcast_if_small(checkpointed(pages.union(pairs.select("course_url", "url", F.lit(True))), "course_pages"))
    kind, _, _ = resource_parts(site_path("url", site.domain))
    recent = VersionedTable(stream.sparkSession, f"{checkpoint}-recent")

    def publish(batch: DataFrame, batch_id: int) -> None:
        timed = _timed_visits(batch, site).where(F.expr(f"received_at BETWEEN event_time AND event_time + INTERVAL {lateness}"))
        seen = timed.select("ip", site_path("url", site.domain).alias("url"), kind.alias("kind"), "event_time").join(listed, "url")
        counted = seen.where(~F.col("is_lesson") | F.col("kind").isin(*site.lesson_types))
        new = counted.select("ip", "course_url", "event_time", F.when(F.col("is_lesson"), F.col("url")).alias("lesson_url"), F.lit(True).alias("fresh"))
        before = recent.read()
        known = new if before is None else new.unionByName(before.withColumn("fresh", F.lit(False)))
        known = checkpointed(known.groupBy("ip", "course_url", "event_time", "lesson_url").agg(F.min("fresh").alias("fresh")), "course_visits")
        _first_lessons(known, within).write.mode("append").parquet(out)
        last = F.broadcast(known.agg(F.max("event_time").alias("last")))
        kept = known.join(last, F.expr(f"event_time >= last - INTERVAL {lateness} - INTERVAL {within}"))
        recent.commit({"data": kept.drop("last", "fresh")})

    return _run(stream.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint))


def _first_lessons(visits: DataFrame, within: str) -> DataFrame:
    """The first lesson after each page visit, if one of the two is fresh; page visits have no lesson_url.

    Time is cut into parts as long as the longest wait, so that a busy address
    is spread over many groups. A page visit looks into its own part and the next,
    and may find a lesson in each.
    """
    length = F.expr(f"unix_seconds(timestamp_seconds(0) + INTERVAL {within})")
    part = F.floor(F.unix_seconds("event_time") / length)
    is_page = F.col("lesson_url").isNull()
    spread = visits.withColumn("part", F.explode(F.when(is_page, F.array(part, part + 1)).otherwise(F.array(part))))
    # Latest first: what came so far, ties included, did not start earlier.
    onwards = Window.partitionBy("ip", "course_url", "part").orderBy(F.col("event_time").desc())
    lesson = F.struct(F.col("event_time").alias("started_at"), "lesson_url", "fresh")
    found = spread.withColumn("first", F.min(F.when(~is_page, lesson)).over(onwards)).where(is_page & (F.col("fresh") | F.col("first.fresh")))
    soon = found.where(F.expr(f"first.started_at <= event_time + INTERVAL {within}"))
    return soon.select("ip", "course_url", F.col("event_time").alias("opened_at"), "first.started_at", "first.lesson_url")


def _earliest(starts: DataFrame) -> DataFrame:
    first = F.min(F.struct("started_at", "lesson_url")).alias("first")
    return starts.groupBy("ip", "course_url", "opened_at").agg(first).select("ip", "course_url", "opened_at", "first.*")


def read_lesson_starts(spark: SparkSession, out: str, site: Site = SITE) -> DataFrame:
    """The first lesson of each page visit and the seconds until it, in local time."""
    wait = F.unix_seconds("started_at") - F.unix_seconds("opened_at")
    opened = local_time_text(F.unix_millis("opened_at"), site.zone)
    return _earliest(spark.read.parquet(out)).select("ip", "course_url", opened.alias("opened_at"), "lesson_url", wait.alias("wait_seconds"))
