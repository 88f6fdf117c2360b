"""Column functions on small rows built here, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from tripwright.functions.csv_text import split_fields, strip_line_end
from tripwright.functions.json_text import is_single_array, is_single_object, single_object_values
from tripwright.functions.parse import to_boolean, to_double, to_long, to_timestamp
from tripwright.functions.time import iso_week_start, miles_to_km, trip_duration_time, utc_date, whole_seconds_between

UTC = dt.timezone.utc


def ts(*args):
    return dt.datetime(*args, tzinfo=UTC)


def test_trip_duration_cases(spark):
    cases = [
        (ts(2025, 1, 1, 10), ts(2025, 1, 1, 10, 15, 30), 930, "00:15:30"),
        (ts(2025, 1, 1, 23, 50), ts(2025, 1, 2, 0, 10), 1200, "00:20:00"),
        (ts(2025, 1, 1, 10), ts(2025, 1, 2, 10), 86400, "00:00:00"),
        (ts(2025, 1, 1, 10), ts(2025, 1, 2, 11), 90000, "01:00:00"),
        (ts(2025, 1, 1, 10), ts(2025, 1, 1, 9, 50), -600, "23:50:00"),
        (ts(2025, 1, 1, 10, 0, 0, 900000), ts(2025, 1, 1, 10, 0, 1, 100000), 0, "00:00:00"),
        (ts(2025, 1, 1, 10), ts(2025, 1, 1, 9, 50, 0, 20), -599, "23:50:01"),
        (ts(2025, 3, 9, 6, 50), ts(2025, 3, 9, 7, 10), 1200, "00:20:00"),
        (ts(2025, 1, 1, 10), None, None, None),
    ]
    df = spark.createDataFrame([(a, b) for a, b, _, _ in cases], "p timestamp, d timestamp")
    rows = df.select(whole_seconds_between("p", "d").alias("s"), trip_duration_time("p", "d").alias("t")).collect()
    assert [(r.s, r.t) for r in rows] == [(s, t) for _, _, s, t in cases]


def test_duration_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(ts(2025, 3, 9, 6, 50), ts(2025, 3, 9, 7, 10))], "p timestamp, d timestamp")
        row = df.select(trip_duration_time("p", "d").alias("t"), utc_date("p").alias("day")).first()
        assert row.t == "00:20:00" and row.day == dt.date(2025, 3, 9)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_miles_to_km(spark):
    miles = [0.5, 1.0, 2.5, 10.0, 20.0, -1.0, None]
    df = spark.createDataFrame([(m,) for m in miles], "m double")
    assert [r.k for r in df.select(miles_to_km("m").alias("k")).collect()] == [0.8, 1.61, 4.02, 16.09, 32.19, -1.61, None]


def test_iso_week_start(spark):
    days = [dt.date(2026, 3, 2), dt.date(2026, 3, 8), dt.date(2026, 3, 9), dt.date(2026, 1, 1)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r.w for r in df.select(iso_week_start("d").alias("w")).collect()]
    assert got == [dt.date(2026, 3, 2), dt.date(2026, 3, 2), dt.date(2026, 3, 9), dt.date(2025, 12, 29)]


def test_text_typing(spark):
    texts = ["1", "-2", "+3", "1.0", "abc", "", "99999999999999999999", "1e3", ".5", "5.", "Y", "n", "TRUE", "0"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(to_long(F.col("t")).alias("l"), to_double(F.col("t")).alias("d"),
                     to_boolean(F.col("t")).alias("b")).collect()
    assert [r.l for r in rows] == [1, -2, 3, None, None, None, None, None, None, None, None, None, None, 0]
    assert [r.d for r in rows] == [1.0, -2.0, 3.0, 1.0, None, None, 1e20, 1000.0, 0.5, 5.0, None, None, None, 0.0]
    assert [r.b for r in rows] == [True, None, None, None, None, None, None, None, None, None, True, False, True, False]


def test_timestamp_typing(spark):
    texts = {
        "2026-03-28 04:48:40": ts(2026, 3, 28, 4, 48, 40),
        "2026-03-28T04:48:40.5": ts(2026, 3, 28, 4, 48, 40, 500000),
        "2026-03-28T04:48:40.123456+05:30": ts(2026, 3, 27, 23, 18, 40, 123456),
        "2026-03-28T04:48:40Z": ts(2026, 3, 28, 4, 48, 40),
        "2026-03-28T04:48:40-03": ts(2026, 3, 28, 7, 48, 40),
        "2026-02-30 04:48:40": None,
        "2026-03-29 24:61:00": None,
        "2026-03-28": None,
        "2026-03-28T04:48:40.1234567": None,
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(to_timestamp(F.col("t")).alias("v")).collect()]
    want = [None if v is None else v.astimezone(UTC).replace(tzinfo=None) for v in texts.values()]
    assert got == want


def test_csv_fields(spark):
    lines = ['a,,b', 'a,', '', '"x,y",b', '"x""q",,""', '"x,y', 'ab"c"', 'a,b\r', ',,']
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = [r.f for r in df.select(split_fields(strip_line_end(F.col("line"))).alias("f")).collect()]
    assert got == [["a", None, "b"], ["a", None], [None], ["x,y", "b"], ['x"q', None, ""], None, None,
                   ["a", "b"], [None, None, None]]


def test_json_single_value_checks(spark):
    # Made-up JSON texts, some deliberately broken.
    texts = ['{"a":1}', ' {"a":1}\n', '{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}]',
             '[{"a":1}]', "{'a':1}", '{"a":NaN}', '"{}"', '', '[]']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(is_single_object(F.col("t")).alias("o"), is_single_array(F.col("t")).alias("a")).collect()
    assert [r.o for r in rows] == [True, True, False, False, False, False, False, False, False, False, False, False]
    assert [r.a for r in rows] == [False, False, False, False, False, False, True, False, False, False, False, True]


def test_values_of_a_single_json_object(spark):
    # Made-up JSON texts, most deliberately broken.
    good = {'{"a":1}': {"a": "1"}, ' {"a" : 1.50 , "b":"x 1","c":null}\n': {"a": "1.50", "b": "x 1", "c": None}, "{}": {},
            '{"a":{"b":[-1.0e5,"2"]}}': {"a": '{"b":[-1.0e5,"2"]}'}, '{"a":"\\u0001","b":7}': {"a": "\u0001", "b": "7"}}
    broken = ['{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}]', '[{"a":1}]', "{'a':1}", '{"a":NaN}', '"{}"', "", "5", "null",
              '{"a":01}', '{12:3}', '{"a":{1:2}}', '{"a":-}', '{"a":+1}', '{"a":.5}', '{"a":1.}', '{"a":1 2}', '{"a":true1}', '{"a":1', '{"a":"1}', None]
    df = spark.createDataFrame([(t,) for t in [*good, *broken]], "t string")
    rows = df.select("t", single_object_values(F.col("t")).alias("v"), is_single_object(F.col("t")).alias("o")).collect()
    assert {r.t: r.v for r in rows} == good | dict.fromkeys(broken)
    assert [r.o for r in rows] == [r.v is not None for r in rows]
