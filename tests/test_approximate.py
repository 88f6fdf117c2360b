"""Approximate reports within their stated bounds, and final windows under a watermark."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pytest

from tests import brute
from tripwright.plans import reports, streams
from tripwright.sources.tables import TripSources


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _within_rank(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, got, abs_tol=1e-6)]
    return any(abs(r - target) <= 0.01 * n + 1 for r in ranks)


def test_duration_quantiles(spark, folder):
    groups = defaultdict(list)
    for r in TripSources(spark, folder).staging.select("VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime").collect():
        if r[1] is not None and r[2] is not None:
            groups[r[0]].append((r[2] - r[1]) / dt.timedelta(seconds=1))
    got = {r.vendor_id: r for r in reports.approx_duration_quantiles(spark, folder).collect()}
    assert got.keys() == groups.keys()
    for vendor, values in groups.items():
        row = got[vendor]
        assert row.trips == len(values)
        for q, v in [(0.5, row.p50_seconds), (0.9, row.p90_seconds), (0.99, row.p99_seconds)]:
            assert _within_rank(values, q, v), (vendor, q, v)


def test_fare_quartiles(spark, folder):
    groups = defaultdict(list)
    for r in TripSources(spark, folder).staging.select("PULocationID", "fare_amount").collect():
        if r[1] is not None:
            groups[r[0]].append(r[1])
    got = {r.pu_location_id: r for r in reports.approx_fare_quantiles_by_zone(spark, folder).collect()}
    assert got.keys() == groups.keys()
    for zone, values in groups.items():
        row = got[zone]
        assert row.trips == len(values)
        for q, v in [(0.25, row.p25_fare), (0.5, row.p50_fare), (0.75, row.p75_fare)]:
            assert _within_rank(values, q, v), (zone, q, v)


def test_distinct_pairs_within_five_percent(spark, folder):
    pairs, trips = defaultdict(set), Counter()
    for r in TripSources(spark, folder).staging.select("lpep_pickup_datetime", "PULocationID", "DOLocationID").collect():
        day = None if r[0] is None else r[0].date()
        pairs[day].add((r[1], r[2]))
        trips[day] += 1
    got = {r.pickup_date: r for r in reports.approx_distinct_od_pairs_daily(spark, folder).collect()}
    assert got.keys() == pairs.keys()
    for day, exact in pairs.items():
        assert got[day].trips == trips[day]
        assert abs(got[day].distinct_pairs - len(exact)) <= 0.05 * len(exact)


def test_watermarked_counts_emit_final_windows(spark, folder):
    seen, exact, latest = set(), Counter(), None
    for r in TripSources(spark, folder).messages.collect():
        latest = r.publish_time if latest is None else max(latest, r.publish_time)
        if r.message_id in seen:
            continue
        seen.add(r.message_id)
        if brute.message_record(bytes(r.payload))[0] is None:
            exact[r.publish_time.replace(second=0, microsecond=0)] += 1
    watermark = latest - dt.timedelta(minutes=10)
    want = {w: n for w, n in exact.items() if w + dt.timedelta(minutes=1) <= watermark}
    got = {r.window_start: r.trips for r in streams.stream_watermarked_window_counts(spark, folder).collect()}
    assert got == want
