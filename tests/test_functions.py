"""Edge vectors of the column rules, evaluated by Spark on small built rows."""

import pytest
from pyspark.sql import functions as F

from playmart.functions import catalog as rules
from playmart.functions.logline import split_log_line


def one_column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_split_log_line(spark):
    got = one_column(spark, ["a&b&T&{}&e&f", "a&b&T&{}&e&", "a&b&T&{}&e&f&&", "a&b&T&R&B&e&f", "", "a&&b\r"], split_log_line)
    assert got == [
        ["a", "b", "T", "{}", "e", "f"],
        ["a", "b", "T", "{}", "e"],
        ["a", "b", "T", "{}", "e", "f"],
        ["a", "b", "T", "R", "B", "e", "f"],
        [""],
        ["a", "", "b\r"],
    ]


def test_album_title(spark):
    got = one_column(spark, ["x《A》y《B》", "《》", "《A", None, "plain", "《a《b》"], rules.album_title)
    assert got == ["A", "", "暂无专辑", "暂无专辑", "暂无专辑", "a《b"]


def test_album_title_v1(spark):
    got = one_column(spark, ["x《A》y《B》", "《》", "《A", None, "《》《B》"], rules.album_title_v1)
    assert got == ["《A》", "暂无专辑", "《A》", "暂无专辑", "《B》"]


def test_post_time(spark):
    got = one_column(
        spark,
        ["1.5E12", "1.552185000123E12", "ERR", "1E17", "2019-1-2 3:4:5", "2019-01-02 03:04:05.0",
         "2019-02-30 00:00:00", "2019-03-10 02:30:00", "2019-01-02", "1500000000000", None,
         "0000-00-00 00:00:00", "2019-13-01 24:60:60"],
        rules.post_time,
    )
    assert got == [
        "2017-07-14 02:40:00", "2019-03-10 02:30:00", "", "", "2019-01-02 03:04:05",
        "2019-01-02 03:04:05", "2019-03-02 00:00:00", "2019-03-10 02:30:00", "", "", "",
        "", "2020-01-02 01:01:00",
    ]


def test_post_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = one_column(spark, ["1.552185000123E12", "2019-03-10 02:30:00"], rules.post_time)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2019-03-10 02:30:00", "2019-03-10 02:30:00"]


def test_post_time_v1(spark):
    got = one_column(spark, ["1.5E12", "ERR", "2019-1-2", None], rules.post_time_v1)
    assert got == ["2017-07-14 02:40:00", None, "2019-1-2", None]


@pytest.mark.parametrize(
    "text,expected",
    [
        ('[{"name":"A","id":1},{"name":"B","id":2}]', ("A", "1", "B", "2")),
        ('[{"name":"A","id":"7"}]', ("A", "7", "", "")),
        ('[{"id":1},{"id":2}]', (None, "1", None, "2")),
        ('[5,{"name":"B"}]', (None, None, "B", None)),
        ("[]", ("", "", "", "")),
        ('{"name":"A"}', (None, None, None, None)),
        ('[{"name":"A","id":1', (None, None, None, None)),
        (None, (None, None, None, None)),
    ],
)
def test_singer_fields(spark, text, expected):
    df = spark.createDataFrame([(text,)], "x string")
    f = rules.singer_fields(F.col("x"))
    row = df.select(f["singer1"], f["singer1id"], f["singer2"], f["singer2id"]).first()
    assert tuple(row) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ('[{"name":"A","id":1}]', ("A", "1", "", "")),
        ('[{"name":"A","id":1},{"name":"B","id":2}]', ("", "", "", "")),
        ('[{"name":"A"}]', (None, None, None, None)),
        ('[{"name":"","id":1}]', ("", "1", "", "")),
        ("null", (None, None, None, None)),
        (None, (None, None, None, None)),
        ('[{"a":1},{"b":2},{"c":3}]', (None, None, None, None)),
    ],
)
def test_singer_fields_v1(spark, text, expected):
    df = spark.createDataFrame([(text,)], "x string")
    f = rules.singer_fields_v1(F.col("x"))
    row = df.select(f["singer1"], f["singer1id"], f["singer2"], f["singer2id"]).first()
    assert tuple(row) == expected


def test_product_types(spark):
    got = one_column(spark, ["[1.0, 2.9,-1.9]", "[1,x,3]", "[]", None, "[2,,5]", "[1,99999999999]", "[7]"], rules.product_types)
    assert got == [[1, 2, -1], [1], [], [], [2], [1], [7]]


def test_product_types_v1(spark):
    got = one_column(spark, ["[1.0, 2.9,-1.9]", "[1,x,3]", "[]", None, "[2,,5]", "[7]"], rules.product_types_v1)
    assert got == [[1, 2, -1], None, None, None, None, [7]]


def test_name_fallbacks(spark):
    df = spark.createDataFrame([(None, "o"), ("", "o"), ("  ", "o"), ("n", "o")], "name string, other string")
    rows = df.select(
        rules.name_fallback(F.col("name"), F.col("other")), rules.name_fallback_v1(F.col("name"), F.col("other"))
    ).collect()
    assert [tuple(r) for r in rows] == [("o", "o"), ("", "o"), ("  ", "  "), ("n", "n")]
