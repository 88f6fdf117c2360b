"""Streaming jobs against row-by-row statements over the message table."""

import datetime as dt
import json
import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.compare import assert_same_bag
from tripwright.plans import streams
from tripwright.plans.workspace import Workspace
from tripwright.schema import MESSAGES_SCHEMA
from tripwright.sources.tables import TripSources
from tripwright.streaming.ingest import IngestTargets, ingest, ingest_available, read_streamed
from tripwright.streaming.messages import table_stream


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def expected(spark, folder):
    """message_id -> (publish_time, payload, reason, values, deliveries) for every distinct id."""
    out = {}
    for r in TripSources(spark, folder).messages.collect():
        if r.message_id in out:
            out[r.message_id][4] += 1
            continue
        reason, values = brute.message_record(bytes(r.payload))
        out[r.message_id] = [r.publish_time, bytes(r.payload), reason, values, 1]
    return out


def test_ingest_appends_each_valid_message_once(spark, folder, expected):
    want = Counter(v[3] for v in expected.values() if v[2] is None)
    got = Counter(tuple(r) for r in streams.stream_ingest(spark, folder).collect())
    assert got == want


def test_dead_letters_hold_first_reason(spark, folder, expected):
    want = {k: (v[0], v[1], v[2]) for k, v in expected.items() if v[2] is not None}
    got = {r.message_id: (r.publish_time, bytes(r.payload), r.reason)
           for r in streams.stream_dead_letters(spark, folder).collect()}
    assert got == want and set(r[2] for r in want.values()) >= {"encoding", "json"}


def test_minute_counts(spark, folder, expected):
    want = {}
    for publish, _, reason, values, _ in expected.values():
        if reason is None:
            minute = publish.replace(second=0, microsecond=0)
            trips, fares = want.get(minute, (0, None))
            fare = values[9]
            want[minute] = (trips + 1, fares if fare is None else (fare if fares is None else fares + fare))
    got = {r.window_start: (r.trips, r.fare_total) for r in streams.stream_minute_counts(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k, (trips, fares) in want.items():
        assert got[k][0] == trips and (fares is None) == (got[k][1] is None)
        assert fares is None or math.isclose(got[k][1], fares, abs_tol=1e-6)


def test_zone_running_counts(spark, folder, expected):
    want = {}
    for _, _, reason, values, _ in expected.values():
        if reason is None:
            trips, last = want.get(values[5], (0, None))
            pickup = values[1]
            want[values[5]] = (trips + 1, pickup if last is None or (pickup is not None and pickup > last) else last)
    got = {r.pu_location_id: (r.trips, r.last_pickup) for r in streams.stream_zone_running_counts(spark, folder).collect()}
    assert got == want


def test_late_messages(spark, folder, expected):
    want = {}
    for mid, (publish, _, reason, values, _) in expected.items():
        if reason is None and values[1] is not None:
            lag = (publish - values[1]) / dt.timedelta(seconds=1)
            if lag > 3600:
                want[mid] = int(lag)
    got = {r.message_id: r.lag_seconds for r in streams.stream_late_messages(spark, folder).collect()}
    assert got == want and want


def test_lag_quantiles_within_rank_bound(spark, folder, expected):
    lags = {}
    for publish, _, reason, values, _ in expected.values():
        if reason is None and values[1] is not None:
            hour = publish.replace(minute=0, second=0, microsecond=0)
            lags.setdefault(hour, []).append((publish - values[1]) / dt.timedelta(seconds=1))
    got = {r.publish_hour: r for r in streams.stream_lag_quantiles(spark, folder).collect()}
    assert got.keys() == lags.keys()
    for hour, values in lags.items():
        values.sort()
        n = len(values)
        row = got[hour]
        assert row.messages == n
        for q, v in [(0.5, row.p50_lag_seconds), (0.95, row.p95_lag_seconds)]:
            ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, v, abs_tol=1e-6)]
            assert any(abs(r - math.ceil(q * n)) <= 0.01 * n + 1 for r in ranks), (hour, q, v)


def test_redeliveries(spark, folder, expected):
    want = {k: (v[4], v[0]) for k, v in expected.items() if v[4] >= 2}
    got = {r.message_id: (r.deliveries, r.first_publish_time) for r in streams.stream_redelivery_report(spark, folder).collect()}
    assert got == want and want


def test_windows_split_at_the_minute(spark):
    ws = Workspace.fresh(spark, "windows_edge")
    # Made-up messages one microsecond either side of a minute boundary.
    rows = [("a", dt.datetime(2026, 3, 28, 10, 0, 59, 999999), b"{}"), ("b", dt.datetime(2026, 3, 28, 10, 1), b"{}"),
            ("a", dt.datetime(2026, 3, 28, 10, 0, 59, 999999), b"{}")]
    spark.createDataFrame(rows, MESSAGES_SCHEMA).write.parquet(ws.at("topic"))
    from tripwright.streaming import reports as sr
    from tripwright.streaming.sinks import drain
    drain(sr.window_assignments(table_stream(spark, ws.at("topic")), ws.at("out"), ws.checkpoint("out")))
    got = {r.message_id: r.window_start for r in spark.read.parquet(ws.at("out")).collect()}
    assert got == {"a": dt.datetime(2026, 3, 28, 10, 0), "b": dt.datetime(2026, 3, 28, 10, 1)}


def test_stream_never_creates_staging(spark, folder):
    ws = Workspace.fresh(spark, "no_staging")
    with pytest.raises(FileNotFoundError):
        ingest(spark, streams.messages_of(spark, folder), IngestTargets(ws.staging, ws.dead_letters, ws.checkpoint("x")))
    from tripwright.session import path_exists
    assert not path_exists(spark, ws.staging.root)


def test_published_messages_ingest_back_to_staging(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    payloads = streams.stream_publish_json(spark, folder)
    first = json.loads(payloads.first().payload)
    assert list(first) == [name for name, _ in brute.FIELDS]
    assert first["lpep_pickup_datetime"] is None or first["lpep_pickup_datetime"].endswith("+00:00")
    ws = Workspace.fresh(spark, "publish_law")
    messages = payloads.select(F.expr("uuid()").alias("message_id"), F.current_timestamp().alias("publish_time"),
                               F.encode("payload", "UTF-8").alias("payload"))
    messages.write.parquet(ws.at("topic"))
    src = TripSources(spark, folder)
    ws.staging.append(src.staging.where(F.lit(False)), "staging")
    ingest_available(spark, table_stream(spark, ws.at("topic")), IngestTargets(ws.staging, ws.dead_letters, ws.checkpoint("i")))
    got = Counter(tuple(r) for r in read_streamed(spark, ws.staging).collect())
    assert got == Counter(tuple(r) for r in src.staging.collect())


def _two_part_topic(spark, folder, ws):
    """The message table written to a topic folder in two parts, the first part alone first."""
    messages = TripSources(spark, folder).messages.withColumn("_pos", F.monotonically_increasing_id())
    half = messages.count() // 2
    first = messages.orderBy("_pos").limit(half)
    rest = messages.join(first.select("_pos"), "_pos", "left_anti")
    return [part.drop("_pos") for part in (first, rest)]


def test_zone_counts_survive_a_restart(spark, folder):
    from tripwright.streaming import reports as sr
    from tripwright.streaming.sinks import drain
    ws = Workspace.fresh(spark, "zone_restart")
    topic = ws.at("topic")
    for part in _two_part_topic(spark, folder, ws):
        part.write.mode("append").parquet(topic)
        aggregated = sr.zone_counts(table_stream(spark, topic))
        drain(sr.start_state(aggregated, ws.at("state"), ws.checkpoint("state")))
    zones = TripSources(spark, folder).zones
    got = Counter(map(tuple, sr.read_zone_counts(spark, ws.at("state"), aggregated, zones).collect()))
    assert got == Counter(map(tuple, streams.stream_zone_running_counts(spark, folder).collect()))


def test_resumed_ingest_repeats_no_dead_letter(spark, folder):
    from tripwright.streaming.ingest import read_dead_letters
    ws = Workspace.fresh(spark, "dead_restart")
    ws.staging.append(TripSources(spark, folder).staging.where(F.lit(False)), "staging")
    topic = ws.at("topic")
    targets = IngestTargets(ws.staging, ws.dead_letters, ws.checkpoint("ingest"))
    for part in _two_part_topic(spark, folder, ws):
        part.write.mode("append").parquet(topic)
        ingest_available(spark, table_stream(spark, topic), targets)
    got = Counter(map(tuple, read_dead_letters(spark, ws.dead_letters).collect()))
    assert got == Counter(map(tuple, streams.stream_dead_letters(spark, folder).collect()))
    assert Counter(map(tuple, read_streamed(spark, ws.staging).collect())) == \
        Counter(map(tuple, streams.stream_ingest(spark, folder).collect()))


def test_late_messages_and_second_queries_lose_nothing(spark):
    ws = Workspace.fresh(spark, "late")
    ws.staging.create(spark)
    at = lambda hour: dt.datetime(2026, 3, 30, hour, tzinfo=dt.timezone.utc)
    for topic, arrivals in (("one", [("a", 12), ("b", 9), ("a", 12)]), ("two", [("c", 12)])):
        for i, (message_id, hour) in enumerate(arrivals):
            row = [(message_id, at(hour), b'{"VendorID": 1}')]
            spark.createDataFrame(row, MESSAGES_SCHEMA).write.mode("append").parquet(ws.at(topic))
            ingest_available(spark, table_stream(spark, ws.at(topic)), IngestTargets(ws.staging, ws.dead_letters, ws.checkpoint(topic)))
    assert ws.staging.read(spark).count() == 3


def test_a_stream_reads_a_table_of_several_files(spark, sf0001):
    whole = spark.read.parquet(f"{sf0001}/trip_messages.parquet")
    ws = Workspace.fresh(spark, "folders")
    whole.repartition(3).write.parquet(ws.at("trip_messages.parquet"))
    expected = streams.stream_minute_counts(spark, sf0001).orderBy("window_start").collect()
    assert streams.stream_minute_counts(spark, ws.at().rstrip("/")).orderBy("window_start").collect() == expected


def test_streamed_mart_matches_sql(spark, sf0001):
    assert_same_bag(streams.stream_trip_mart(spark, sf0001), sf0001, streams.STREAM_TRIP_MART_SQL)


def test_lag_alerts_are_exact_about_their_hours(spark, sf001):
    trips = streams.stream_late_messages(spark, sf001).groupBy(F.date_trunc("hour", "publish_time").alias("h")).count()
    late = {r.h: r["count"] for r in trips.collect()}
    alerts = streams.stream_ingest_lag_alerts(spark, sf001).collect()
    for r in alerts:
        assert r.late_messages == late[r.publish_hour] and r.late_messages * 20 > r.messages and r.p95_lag_seconds > 3600
    counts = {r.publish_hour: r.messages for r in streams.stream_lag_quantiles(spark, sf001).collect()}
    assert {r.publish_hour for r in alerts} == {h for h, n in late.items() if n * 20 > counts[h]}


def test_a_replay_adds_only_what_is_missing(spark):
    ws = Workspace.fresh(spark, "replay")
    ws.staging.create(spark)
    # Made-up messages of three days, one of them invalid.
    rows = [(str(i), dt.datetime(2026, 3, 1 + i % 3, tzinfo=dt.timezone.utc), b'{"VendorID": 1}' if i else b"no JSON") for i in range(9)]
    for topic, part in (("first", [r for r in rows if r[1].day != 2]), ("replay", rows), ("replay_again", rows[::-1])):
        spark.createDataFrame(part, MESSAGES_SCHEMA).write.parquet(ws.at(topic))
        ingest_available(spark, table_stream(spark, ws.at(topic)), IngestTargets(ws.staging, ws.dead_letters, ws.checkpoint(topic)))
    assert ws.staging.read(spark).count() == 8
    assert spark.read.parquet(ws.dead_letters).count() == 1
