"""Results do not depend on the session time zone or on ANSI mode."""

from collections import Counter

import pytest

from tripwright.plans import loading, reports, streams

JOBS = [reports.trip_mart, reports.daily_zone_trips, reports.hourly_demand_profile,
        reports.week_over_week_zone_change, reports.duration_histogram, loading.csv_trip_load,
        loading.json_trip_load, streams.stream_ingest, streams.stream_window_assign, streams.stream_publish_json]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_result_under_another_zone_and_ansi_off(spark, sf0001, job):
    baseline = Counter(map(tuple, job(spark, sf0001).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        other = Counter(map(tuple, job(spark, sf0001).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert other == baseline
