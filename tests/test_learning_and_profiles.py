"""Crawler scores, clusters, forecasts and profile parsing."""

from __future__ import annotations
from visitlens.operators.fields import log_fields
from visitlens.sources.profiles import profiles_from_lines
from visitlens.sources.tables import read_table


def _auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_profile_lines_of_odd_shapes(spark):
    # Made-up export lines: keys that differ by case, arrays, text after an object, mixed types.
    good = {
        '{"name":"Ada","Name":"Eve","age":"-5"}': ("Ada", None, None),
        '{"Name":"Eve","age":-5,"tags":"x"}': (None, -5, None),
        ' {"name":"Bo","tags":["b","a","b"],"age":7.0} ': ("Bo", None, ["b", "a", "b"]),
        "{}": (None, None, None),
    }
    bad = ['[{"name":"a"},{"name":"b"}]', '{"name":"a"} x', '{"name":"a"}{"name":"b"}', '{"name":"a"},{"name":"b"}', '{"name":"a"}]', '{"name":"a"}}', '{"name":"a"},"b":1', "3", "null"]
    df = spark.createDataFrame([(t,) for t in [*good, *bad, " ", None]], "line string")
    got = profiles_from_lines(df).collect()
    assert [(r.name, r.age, r.tags) for r in got if r.corrupt_record is None] == list(good.values())
    assert [r.corrupt_record for r in got if r.corrupt_record is not None] == bad


def test_profile_lines(spark):
    # Made-up export lines: quoted and bare ages, nulls, a float, an empty line and a cut-off object.
    lines = [
        '{"name":"Ada","age":30,"tags":["go","go"]}',
        '{"name":"Bo","age":"41","city":"Zenbi"}',
        '{"name":"Cy","age":null,"signup":"2025-01-02"}',
        '{"name":"Di","age":2.5}',
        "",
        '{"name":"Ed","ag',
    ]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "line_no long, line string")
    got = profiles_from_lines(df).collect()
    assert len(got) == 5
    by_name = {r.name: r for r in got if r.name}
    assert by_name["Ada"].age == 30 and by_name["Ada"].tags == ["go", "go"]
    assert by_name["Bo"].age == 41 and by_name["Bo"].city == "Zenbi"
    assert by_name["Cy"].age is None and by_name["Cy"].signup == "2025-01-02"
    assert by_name["Di"].age is None
    corrupt = [r for r in got if r.corrupt_record is not None]
    assert len(corrupt) == 1 and corrupt[0].corrupt_record == '{"name":"Ed","ag' and corrupt[0].name is None
