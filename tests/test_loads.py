"""The CSV and JSON loads, the validation report and lateness against a row-by-row statement."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import brute
from tripwright.operators.drops import csv_records, json_items
from tripwright.plans import loading
from tripwright.sources.tables import TripSources

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def _folder(name):
    path = os.path.join(os.environ["TEST_DATA_DIR"], name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} folder")
    return path


def _csv_expected(spark, folder):
    recs = {}
    for r in TripSources(spark, folder).csv_lines.where("line_no > 1").collect():
        recs.setdefault(r.run_date, []).append((r.file_name, r.line_no, *brute.csv_record(r.line)))
    return recs


def _json_expected(spark, folder):
    recs = {}
    for r in TripSources(spark, folder).json_files.collect():
        for pos, reason, column, values in brute.json_file_records(r.file_name, r.content):
            recs.setdefault(r.run_date, []).append((r.file_name, pos, reason, column, values))
    return recs


def _loaded(per_date):
    rows = Counter()
    for recs in per_date.values():
        if all(rec[2] is None for rec in recs):
            rows.update(rec[4] for rec in recs)
    return rows


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("name", FOLDERS)
def test_csv_load_matches_rule(spark, name):
    folder = _folder(name)
    assert _bag(loading.csv_trip_load(spark, folder)) == _loaded(_csv_expected(spark, folder))


@pytest.mark.parametrize("name", FOLDERS)
def test_json_load_matches_rule(spark, name):
    folder = _folder(name)
    assert _bag(loading.json_trip_load(spark, folder)) == _loaded(_json_expected(spark, folder))


@pytest.mark.parametrize("name", FOLDERS)
def test_validation_report_matches_rule(spark, name):
    folder = _folder(name)
    want = Counter()
    for run_date, recs in _csv_expected(spark, folder).items():
        want.update(("csv", run_date, f, p, reason, col) for f, p, reason, col, _ in recs if reason)
    for run_date, recs in _json_expected(spark, folder).items():
        want.update(("json", run_date, f, p, reason, col) for f, p, reason, col, _ in recs if reason)
    assert _bag(loading.load_validation_report(spark, folder)) == want


def test_late_drop_rows_matches_rule(spark):
    folder = _folder("sf0.01")
    want = Counter()
    for source, per_date in [("csv", _csv_expected(spark, folder)), ("json", _json_expected(spark, folder))]:
        for run_date, recs in per_date.items():
            for rec in recs:
                if rec[2] is None:
                    pickup = rec[4][1]
                    lag = None if pickup is None else (run_date - pickup.date()).days
                    want[(run_date, source, lag)] += 1
    got = {(r.run_date, r.source, r.lag_days): r.trips for r in loading.late_drop_rows(spark, folder).collect()}
    assert got == dict(want)


def test_a_bad_line_fails_only_its_date(spark):
    folder = _folder("sf0.01")
    per_date = _csv_expected(spark, folder)
    failed = {d for d, recs in per_date.items() if any(r[2] for r in recs)}
    assert failed, "the data should hold a run date with bad lines"
    loaded = loading.csv_trip_load(spark, folder)
    assert loaded.count() == sum(len(recs) for d, recs in per_date.items() if d not in failed)


def test_lookups_reload_wholly_and_twice_the_same(spark):
    folder = _folder("sf0.001")
    first = _bag(loading.lookup_zone_reload(spark, folder))
    assert first == _bag(TripSources(spark, folder).zones) and len(first) == 265
    assert _bag(loading.lookup_zone_reload(spark, folder)) == first
    assert _bag(loading.lookup_payment_reload(spark, folder)) == _bag(TripSources(spark, folder).payments)


def test_utc_instants_round_trip(spark):
    assert brute.type_text("2026-03-28T04:48:40+05:30", "ts") == dt.datetime(2026, 3, 27, 23, 18, 40)


def test_rows_of_one_row_group_are_parsed_by_every_core(spark, tmp_path):
    """A file has many splits here, but all of its rows come with one of them.  The text is made up."""
    lines = spark.range(1, 4001).selectExpr("id AS line_id", "DATE'2026-03-29' AS run_date", "'a.csv' AS file_name", "CAST(id AS INT) AS line_no", "repeat(sha2(CAST(id AS STRING), 256), 3) AS line")
    files = spark.range(400).selectExpr("id AS file_id", "DATE'2026-03-29' AS run_date", "CONCAT(id, '.json') AS file_name", "CONCAT('[{\"a\": \"', repeat(sha2(CAST(id AS STRING), 256), 20), '\"}]') AS content")
    cores = spark.sparkContext.defaultParallelism
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        for name, rows, parse in (("lines", lines, csv_records), ("files", files, json_items)):
            rows.coalesce(1).write.parquet(f"{tmp_path}/{name}")
            stored = spark.read.parquet(f"{tmp_path}/{name}")
            assert stored.rdd.getNumPartitions() >= cores
            assert stored.select(F.spark_partition_id()).distinct().count() == 1
            tasks = parse(stored).groupBy(F.spark_partition_id()).count().collect()
            assert len(tasks) >= cores
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
