"""What visitors do across courses: overlaps, funnels, completion and returns.

A visitor is an address. Every operator first reduces the log to one row per
visitor and page or day, which collapses repeats and busy addresses before
anything is shuffled, and joins the small catalogs after that.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions.timefmt import day_text, epoch_zero_text
from visitlens.operators.reports import top_n_within
from visitlens.session import broadcast_if_small, checkpointed
from visitlens.settings import SITE, Site

# Courses of one visitor that a task pairs with that visitor's others.
PAIR_CHUNK = 64


def readable_times(visits: DataFrame, site: Site = SITE) -> DataFrame:
    """Visits that are not blank and whose log time could be read."""
    return visits.where(~F.col("time").isin("", epoch_zero_text(site.zone)))


def course_lessons(lessons: DataFrame) -> DataFrame:
    """The distinct (course_url, url) pairs of a lesson catalog."""
    return lessons.select(F.col("url").alias("course_url"), F.col("video_url").alias("url")).distinct()


def course_sets(visits: DataFrame, menu: DataFrame, site: Site = SITE) -> DataFrame:
    """Each set of courses that visitors have looked at, and how many visitors share it.

    Most visitors know few courses, so that millions of them come down to few
    sets, and what follows works on sets instead of visitors.
    """
    seen = visits.where(F.col("source_type").isin(*site.lesson_types)).select("ip", "url").distinct()
    side, _ = broadcast_if_small(menu.select("course_url", F.col("lesson_url").alias("url")).distinct())
    per_visitor = seen.join(side, "url").groupBy("ip").agg(F.array_sort(F.collect_set("course_url")).alias("courses"))
    return per_visitor.groupBy("courses").agg(F.count(F.lit(1)).alias("visitors"))


def course_sizes(sets: DataFrame) -> DataFrame:
    """Distinct visitors of each course."""
    return sets.select(F.explode("courses").alias("course"), "visitors").groupBy("course").agg(F.sum("visitors").alias("size"))


def shared_visitors(sets: DataFrame) -> DataFrame:
    """For every two courses with common visitors, in both directions, how many they share.

    A gateway that visits every course makes all pairs of them: its set is cut
    into chunks, dealt over the cluster, each of which pairs its courses with
    all later ones.
    """
    many = sets.where(F.size("courses") > 1)
    chunks = many.select("*", F.explode(F.sequence(F.lit(0), F.size("courses") - 1, F.lit(PAIR_CHUNK))).alias("start")).repartition(F.hash("courses", "start"))
    firsts = chunks.select("courses", "visitors", "start", F.posexplode(F.slice("courses", F.col("start") + 1, PAIR_CHUNK)).alias("i", "a"))
    later = F.slice("courses", F.col("start") + F.col("i") + 2, F.size("courses"))
    pairs = firsts.select("a", "visitors", F.explode(later).alias("b")).groupBy("a", "b").agg(F.sum("visitors").alias("shared"))
    both = F.explode(F.array(F.struct(F.col("a").alias("course_url"), F.col("b").alias("related_url")), F.struct(F.col("b").alias("course_url"), F.col("a").alias("related_url"))))
    return pairs.select("shared", both.alias("p")).select("p.*", "shared")


def related_courses(sets: DataFrame, n: int = 10) -> DataFrame:
    """For each course the n others with the most similar visitors, by the Jaccard of both sets."""
    sizes = course_sizes(sets)
    size_of = lambda url, name: sizes.select(F.col("course").alias(url), F.col("size").alias(name))
    scored = shared_visitors(sets).join(size_of("course_url", "own"), "course_url").join(size_of("related_url", "other"), "related_url").withColumn(
        "score", F.col("shared") / (F.col("own") + F.col("other") - F.col("shared"))
    )
    ranked = top_n_within(scored, "course_url", [F.col("score").desc(), F.col("related_url").asc()], n)
    return ranked.select("course_url", "rank", "related_url", "shared", "score")


def course_funnel(visits: DataFrame, courses: DataFrame, lessons: DataFrame, site: Site = SITE) -> DataFrame:
    """Per course, the visitors who opened its page, then watched, then practised.

    Each step keeps one time per visitor and course: the first page visit,
    the first video from then on, and the last code lesson, which comes late
    enough if any does. No visitor's visits are ever sorted.
    """
    urls = courses.select(F.col("url").alias("course_url")).distinct()
    pages = urls.select("course_url", F.col("course_url").alias("url"), F.lit("page").alias("role"))
    taught = course_lessons(lessons).join(urls, "course_url").select("course_url", "url", F.lit("lesson").alias("role"))
    listed, _ = broadcast_if_small(checkpointed(pages.union(taught), "course_pages"))
    step = F.when(F.col("role") == "page", F.col("role")).otherwise(F.col("source_type")).alias("step")
    taken = readable_times(visits, site).select("ip", "url", "source_type", "time").join(listed, "url")
    # Repeats within a second, and of lessons of one course, collapse here. The
    # log is read for this table alone.
    taken = checkpointed(taken.select("course_url", "ip", step, "time").where(F.col("step").isin("page", "video", "code")).distinct(), "course_steps")
    keys = ["course_url", "ip"]
    opened = taken.where("step = 'page'").groupBy(*keys).agg(F.min("time").alias("opened_at"))
    videos = taken.where("step = 'video'")
    watched = videos.join(opened, keys).where("time >= opened_at").groupBy(*keys).agg(F.min("time").alias("watched_at"))
    coded = taken.where("step = 'code'").groupBy(*keys).agg(F.max("time").alias("coded_at"))
    steps = watched.join(coded, keys, "left").groupBy("course_url").agg(
        F.count(F.lit(1)).alias("watched"), F.count(F.when(F.col("coded_at") >= F.col("watched_at"), 1)).alias("practised")
    )
    counts = opened.groupBy("course_url").agg(F.count(F.lit(1)).alias("opened"))
    number = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return urls.join(counts, "course_url", "left").join(steps, "course_url", "left").select("course_url", number("opened"), number("watched"), number("practised"))


def visitor_retention(visits: DataFrame, site: Site = SITE) -> DataFrame:
    """How many of the visitors first seen on a day come back on each later day.

    A visitor's days are gathered as a set, which tasks start before the
    shuffle: a busy address sends its days, not its visits.
    """
    days = readable_times(visits, site).groupBy("ip").agg(F.collect_set(day_text("time").cast("date")).alias("days"))
    seen = days.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    counts = seen.groupBy("first_day", F.datediff("day", "first_day").cast("long").alias("days_later")).agg(F.count(F.lit(1)).alias("visitors"))
    # One row per pair of days from here on.
    group = F.max(F.when(F.col("days_later") == 0, F.col("visitors"))).over(Window.partitionBy("first_day"))
    return counts.withColumn("share", F.col("visitors") / group)


def course_completion(visits: DataFrame, courses: DataFrame, lessons: DataFrame, site: Site = SITE) -> DataFrame:
    """Per course with lessons: its learners, how many saw all lessons, and the mean share seen."""
    lesson = reduce(lambda a, b: a | b, (F.col("url").startswith(f"/{kind}/") for kind in site.lesson_types))
    listed = checkpointed(course_lessons(lessons).where(lesson).join(courses.select(F.col("url").alias("course_url")).distinct(), "course_url"), "course_lessons")
    sizes = listed.groupBy("course_url").agg(F.count(F.lit(1)).alias("lessons"))
    side, _ = broadcast_if_small(listed)
    seen = visits.where(F.col("source_type").isin(*site.lesson_types)).select("ip", "url").distinct()
    learners = seen.join(side, "url").groupBy("course_url", "ip").agg(F.count(F.lit(1)).alias("seen")).groupBy("course_url", "seen").agg(F.count(F.lit(1)).alias("n"))
    sums = learners.join(sizes, "course_url").groupBy("course_url").agg(
        F.sum("n").alias("learners"), F.sum(F.when(F.col("seen") == F.col("lessons"), F.col("n")).otherwise(0)).alias("finished"), F.sum(F.col("n") * F.col("seen")).alias("seen")
    )
    number = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    share = F.col("seen") / F.col("learners") / F.col("lessons")
    return sizes.join(sums, "course_url", "left").select("course_url", "lessons", number("learners"), number("finished"), share.alias("avg_share"))


def course_suggestions(visits: DataFrame, menu: DataFrame, site: Site = SITE, n: int = 10, neighbours: int = 50) -> DataFrame:
    """For each visitor the n unvisited courses that visitors of the same courses chose most.

    A course's rank adds up, over the visitor's own courses, the share of
    their visitors who also took it, from each course's `neighbours` most
    shared ones; courses that this doesn't reach follow by their visitors.
    Suggestions depend on the set of visited courses alone, so they are made
    once for each set that occurs.
    """
    seen = visits.where(F.col("source_type").isin(*site.lesson_types)).select("ip", "url").distinct()
    side, _ = broadcast_if_small(menu.select("course_url", F.col("lesson_url").alias("url")).distinct())
    visitors = checkpointed(seen.join(side, "url").groupBy("ip").agg(F.array_sort(F.collect_set("course_url")).alias("courses")), "visitor_courses")
    sets = checkpointed(visitors.groupBy("courses").agg(F.count(F.lit(1)).alias("visitors")), "course_sets")
    pairs = checkpointed(shared_visitors(sets), "shared_visitors")
    sizes = checkpointed(course_sizes(sets), "course_sizes")
    chosen = pairs.join(sizes.withColumnRenamed("course", "course_url"), "course_url").withColumn("chance", F.col("shared") / F.col("size"))
    close = top_n_within(chosen, "course_url", [F.col("chance").desc(), F.col("related_url").asc()], neighbours)
    close, _ = broadcast_if_small(checkpointed(close.select(F.col("course_url").alias("own"), F.col("related_url").alias("course_url"), "chance"), "close_courses"))
    likely = (
        sets.select("courses", F.explode("courses").alias("own"))
        .join(close, "own")
        .where(~F.array_contains("courses", F.col("course_url")))
        .groupBy("courses", "course_url")
        .agg(F.sum("chance").alias("chance"))
    )
    best = likely.groupBy("courses").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("chance")).alias("low"), "course_url"))), 1, n).alias("best"))
    known = sets.select("courses").join(best, "courses", "left").select("courses", F.coalesce(F.col("best.course_url"), F.array().cast("array<string>")).alias("best"))
    known = checkpointed(known, "likely_courses")
    # One row per course of the catalog.
    popular = sizes.select(F.col("course").alias("course_url"), F.row_number().over(Window.orderBy(F.col("size").desc(), "course")).alias("place"))
    # So many of the most visited courses always hold n that are new to the visitor.
    places = F.sequence(F.lit(1), F.size("courses") + F.size("best") + n)
    others = known.where(F.size("best") < n).select("courses", "best", F.explode(places).alias("place")).join(popular, "place")
    rest = others.where(~F.array_contains(F.concat("courses", "best"), F.col("course_url"))).groupBy("courses").agg(F.array_sort(F.collect_list(F.struct("place", "course_url"))).alias("rest"))
    more = F.coalesce(F.col("rest.course_url"), F.array().cast("array<string>"))
    full = known.join(rest, "courses", "left").select("courses", F.slice(F.concat("best", more), 1, n).alias("suggested"))
    dealt = visitors.join(full, "courses").select("ip", F.posexplode("suggested").alias("place", "course_url"))
    return dealt.select("ip", (F.col("place") + 1).cast("long").alias("rank"), "course_url")
