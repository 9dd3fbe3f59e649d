"""Lines that can't be used are counted alike everywhere and come back with a reason.

All log lines here are made up.
"""

from __future__ import annotations

import glob
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from helpers import duckdb_rows, same_bag, spark_rows
from visitlens.operators.geo import resolve_segments
from visitlens.plans import behaviour, catalog, cleaning, duckdb_sql as sql, visits
from visitlens.session import shared_dir
from visitlens.sources.profiles import REPEATED_KEYS, profiles_from_lines

FULL = '10.0.0.1 - - [02/Mar/2026:12:00:00 +0800] "POST /api HTTP/1.1" 200 {} "-" "http://www.example.com/{}" - "agent"'
# Eleven tokens: the page URL is missing.
SHORT = '10.0.0.2 - - [02/Mar/2026:12:00:00 +0800] "POST /api HTTP/1.1" 200 54 "-"'


def write(folder, lines):
    """An input folder whose log holds the given lines."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    stamp = datetime(2026, 3, 2, 5, tzinfo=timezone.utc)
    tables = {
        "access_log": {"log_file": ["logs/a.log"] * len(lines), "line_no": list(range(len(lines))), "received_at": [stamp] * len(lines), "line": lines},
        "course_lines": {"crawled_at": [stamp], "line": ["/learn/1, Intro, Java"]},
        "lesson_lines": {"crawled_at": [stamp], "line": ["/learn/1, /video/1, Start"]},
        "ip_ranges": {"ip_start": [10 << 24], "ip_end": [(10 << 24) + 255], "city": ["Zenbi"]},
        "profile_lines": {"line_no": [1], "line": ['{"name":"a"}']},
        "ip_labels": {"label_id": [1], "ip": ["10.0.0.1"], "is_bot": pa.array([0], pa.int32()), "labelled_at": [stamp]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def spaced(tmp_path_factory):
    page = FULL.format(54, "video/1")
    return write(tmp_path_factory.mktemp("spaced"), [page, page + "   ", SHORT, SHORT + "  ", SHORT + " " * 20, "   ", ""])


COUNTING = {
    "log_fields": (cleaning.log_fields, sql.LOG_FIELDS),
    "nonzero_traffic": (cleaning.nonzero_traffic, sql.NONZERO_TRAFFIC),
    "log_epoch_millis": (cleaning.log_epoch_millis, sql.LOG_EPOCH_MILLIS),
    "log_local_time": (cleaning.log_local_time, sql.LOG_LOCAL_TIME),
    "minute_of_day": (cleaning.minute_of_day, sql.MINUTE_OF_DAY),
    "day_key": (cleaning.day_key, sql.DAY_KEY),
    "reject_log_lines": (visits.reject_log_lines, sql.REJECT_LOG_LINES),
    "line_outcome_counts": (visits.line_outcome_counts, sql.LINE_OUTCOME_COUNTS),
    "top_ips": (behaviour.top_ips, sql.TOP_IPS),
    "ingest_audit": (behaviour.ingest_audit, sql.INGEST_AUDIT),
    "late_lines": (behaviour.late_lines, sql.LATE_LINES),
}


@pytest.mark.parametrize("name", sorted(COUNTING))
def test_spaces_at_the_end_add_no_token(spark, spaced, name):
    plan, statement = COUNTING[name]
    assert same_bag(spark_rows(plan(spark, spaced)), duckdb_rows(spaced, statement)[1])


def test_cut_lines_stay_short_with_spaces_after_them(spark, spaced):
    assert [r.line_no for r in cleaning.log_fields(spark, spaced).orderBy("line_no").collect()] == [0, 1]
    assert visits.reject_log_lines(spark, spaced).where("reason = 'short_line'").count() == 5


def new_files(spark, name, run):
    """What a call writes as rejects below the shared folder."""
    root = f"{shared_dir(spark)}/visitlens/{name}/rejects"
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(root)
    system = hadoop.getFileSystem(spark._jsc.hadoopConfiguration())
    listed = lambda: {str(f.getPath()) for f in system.listStatus(hadoop)} if system.exists(hadoop) else set()
    before = listed()
    run()
    (made,) = listed() - before
    return spark.read.parquet(made)


def test_rejects_are_written_with_a_reason(spark, tmp_path):
    folder = write(tmp_path, [FULL.format(54, "video/1"), SHORT, FULL.format("-", "video/2"), FULL.format(7, "video/x"), FULL.format(7, "video/3").replace("www.", "m.")])
    rejects = {name: new_files(spark, name, lambda: plan(spark, folder)) for name, plan in (("log_fields", cleaning.log_fields), ("daily_visits", visits.daily_visits), ("valid_visits", visits.valid_visits))}
    reasons = {name: sorted(r.reason for r in df.collect()) for name, df in rejects.items()}
    assert reasons == {"log_fields": ["short_line"], "daily_visits": ["bad_cms_id", "bad_traffic", "missing_prefix"], "valid_visits": ["bad_id", "bad_traffic"]}
    assert visits.valid_visits(spark, folder).count() == 2


def test_stores_keep_what_a_changed_input_no_longer_holds(spark, tmp_path):
    folder = write(tmp_path, [FULL.format(54, "video/1")])
    assert visits.store_daily_visits(spark, folder).count() == 1
    next_day = FULL.format(54, "video/1").replace("02/Mar", "03/Mar")
    write(tmp_path, [next_day, next_day])
    stored = visits.store_daily_visits(spark, folder).groupBy("day").count().collect()
    assert sorted(map(tuple, stored)) == [("20260302", 1), ("20260303", 2)]


def test_current_catalogs_keep_courses_of_earlier_crawls(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    folder = write(tmp_path, [])
    assert catalog.course_catalog_latest(spark, folder).count() == 1
    pq.write_table(pa.table({"crawled_at": [datetime(2026, 3, 9, tzinfo=timezone.utc)], "line": ["/learn/2, Next, Go"]}), f"{folder}/course_lines.parquet")
    assert {r.url for r in catalog.course_catalog_latest(spark, folder).collect()} == {"/learn/1", "/learn/2"}


def test_rollup_without_visits_has_its_total(spark, tmp_path):
    assert [tuple(r) for r in catalog.label_city_rollup(spark, write(tmp_path, [SHORT])).collect()] == [("all", None, None, 0)]


def test_preview_prints_nested_rows_of_the_join(spark, small_dir, capsys):
    shown = catalog.preview_enriched(spark, small_dir)
    rows, joined = spark_rows(shown), spark_rows(catalog.enriched_visits(spark, small_dir))
    assert len(rows) == min(20, len(joined)) and set(rows) <= set(joined)
    printed = capsys.readouterr().out
    for name in ("origin_log: struct", "course_menu: struct", "learn: struct", "video: struct"):
        assert name in printed


def test_deeply_nested_ranges_give_the_innermost_city(spark):
    depth = 400
    ranges = [(1000 + i, 1_000_000 - i, f"c{i:03}") for i in range(depth)] + [(1000, 1_000_000, "a")]
    segments = resolve_segments(spark.createDataFrame(ranges, "ip_start long, ip_end long, city string"))
    found = [(r.seg_start, r.seg_end, r.city) for r in segments.collect()]
    for ip in (1000, 1001, 1199, 1399, 1400, 65536, 500_000, 999_601, 999_602, 999_999, 1_000_000):
        holding = [(-start, end, city) for start, end, city in ranges if start <= ip <= end]
        assert [city for start, end, city in found if start <= ip <= end] == [min(holding)[2]]


def test_profiles_may_hold_a_key_twice(spark, tmp_path):
    lines = spark.createDataFrame([('{"name":"a","name":"b"}',), ('{"name":"c"',)], "line string")
    behaviour.profile_json_scan(spark, write(tmp_path, []))
    assert spark.conf.get(REPEATED_KEYS) == "true"
    got = [(r.name, r.corrupt_record) for r in profiles_from_lines(lines).collect()]
    assert got == [("b", None), (None, '{"name":"c"')]


def test_the_cleaned_log_and_its_rejects_come_from_one_pass(spark, spaced, tmp_path):
    before = set(glob.glob(f"{shared_dir(spark)}/visitlens/clean_access_log/*"))
    assert cleaning.clean_access_log(spark, spaced).count() == 2
    (out,) = set(glob.glob(f"{shared_dir(spark)}/visitlens/clean_access_log/*")) - before
    rejects = spark.read.text(f"{out}/rejected=true").select(F.split("value", "\t").alias("v")).collect()
    assert sorted((r.v[1], r.v[3]) for r in rejects) == [(str(i), "short_line") for i in range(2, 7)]
    assert cleaning.clean_access_log(spark, write(tmp_path, [SHORT])).count() == 0
