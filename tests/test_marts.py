"""Full, incremental and restated marts; layout and plan checks."""

import datetime as dt
import hashlib
import os
from collections import Counter

from pyspark.sql import functions as F

from tripwright.operators import changes, incremental
from tripwright.operators.incremental import (
    build_full, increment, mart_cutoff, publish_increment, read_mart, restate_days, write_increment,
)
from tripwright.operators.mart import build_mart
from tripwright.operators.staging import StagingTable
from tripwright.plans import reports
from tripwright.plans.workspace import Workspace
from tripwright.schema import MART_COLUMNS, STAGING_COLUMNS, STAGING_SCHEMA
from tripwright.sources.tables import TripSources

UTC = dt.timezone.utc


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _trip(pickup, vendor=1):
    row = dict.fromkeys(STAGING_COLUMNS)
    row.update(VendorID=vendor, lpep_pickup_datetime=pickup, PULocationID=1, DOLocationID=2, payment_type=1,
               trip_distance=1.0)
    return tuple(row[c] for c in STAGING_COLUMNS)


def _at(hour, minute=0):
    return dt.datetime(2025, 1, 1, hour, minute, tzinfo=UTC)


def _lookups(spark):
    zones = spark.createDataFrame([(1, "B", "Zone one", "S"), (2, "B", "N/A", "S")],
                                  "LocationID long, Borough string, Zone string, service_zone string")
    payments = spark.createDataFrame([(1, "Credit Card"), (5, "Unknown")], "payment_type long, description string")
    return zones, payments


def test_incremental_run_sequence(spark):
    zones, payments = _lookups(spark)
    ws = Workspace.fresh(spark, "sequence")
    staging = ws.staging
    runs = [[_at(10), _at(11), None], [_at(10, 30), _at(11), None, _at(12), _at(12)], []]
    sizes = []
    for added in runs:
        if added:
            staging.append(spark.createDataFrame([_trip(p) for p in added], STAGING_SCHEMA), "staging")
        increment(spark, staging.read(spark, keep_partition=True), zones, payments, ws.mart)
        sizes.append(read_mart(spark, ws.mart).count())
    assert sizes == [3, 5, 5]
    build_full(staging.read(spark), zones, payments, ws.mart)
    assert read_mart(spark, ws.mart).count() == 8


def test_empty_mart_admits_every_non_null_pickup(spark):
    zones, payments = _lookups(spark)
    ws = Workspace.fresh(spark, "empty_mart")
    empty = spark.createDataFrame([], STAGING_SCHEMA)
    build_full(empty, zones, payments, ws.mart)
    assert mart_cutoff(spark, ws.mart) is None
    ws.staging.append(spark.createDataFrame([_trip(p) for p in [_at(10), _at(11), None]], STAGING_SCHEMA), "staging")
    increment(spark, ws.staging.read(spark, keep_partition=True), zones, payments, ws.mart)
    assert read_mart(spark, ws.mart).count() == 2


def test_increment_reads_only_days_from_the_cutoff(spark):
    zones, payments = _lookups(spark)
    ws = Workspace.fresh(spark, "pruning")
    ws.staging.append(spark.createDataFrame([_trip(_at(10))], STAGING_SCHEMA), "staging")
    build_full(ws.staging.read(spark), zones, payments, ws.mart)
    from tripwright.operators.incremental import newer_than
    plan = newer_than(ws.staging.read(spark, keep_partition=True), mart_cutoff(spark, ws.mart))._jdf \
        .queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan and "2025-01-01" in plan


def test_mart_joins_broadcast_and_stay_in_the_jvm(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = reports.trip_mart(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 3
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_ranges_are_found_before_the_mart_is_computed(spark, monkeypatch):
    """Finding the ranges computes its rows once more, so these are staging rows, not mart rows."""
    written = []
    monkeypatch.setattr(incremental, "write_day_partitioned", lambda mart, *_, **options: written.append((mart, options)))
    staging = spark.createDataFrame([_trip(dt.datetime(2026, 3, 1, tzinfo=UTC))], STAGING_SCHEMA)
    build_full(staging, *_lookups(spark), "unused")
    (mart, options), = written
    plan = mart._jdf.queryExecution().optimizedPlan().toString()
    assert options["ranged"] and 0 <= plan.index("trip_duration_time") < plan.index("RepartitionByExpression")
    assert "trip_duration_time" not in plan[plan.index("RepartitionByExpression"):]


def test_mart_layout_partitioned_and_clustered(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    src = TripSources(spark, folder)
    ws = Workspace.fresh(spark, "layout")
    build_full(src.staging, src.zones, src.payments, ws.mart)
    days = {p for p in os.listdir(_local(ws.mart)) if p.startswith("pickup_date=")}
    assert "pickup_date=__HIVE_DEFAULT_PARTITION__" in days
    part = os.path.join(_local(ws.mart), sorted(days)[0])
    for name in [f for f in os.listdir(part) if f.endswith(".parquet")]:
        rows = spark.read.parquet(os.path.join(part, name)).select("vendor_id", "pu_location_id").collect()
        keys = [(r.vendor_id is not None, r.vendor_id or 0, r.pu_location_id is not None, r.pu_location_id or 0)
                for r in rows]
        assert keys == sorted(keys)
    assert read_mart(spark, ws.mart).columns == MART_COLUMNS
    assert Counter(map(tuple, read_mart(spark, ws.mart).collect())) == \
        Counter(map(tuple, build_mart(src.staging, src.zones, src.payments).collect()))


def _digest(root, skip):
    out = {}
    root = _local(root)
    for dirpath, _, files in os.walk(root):
        rel = os.path.relpath(dirpath, root)
        if rel.split(os.sep)[0] in skip:
            continue
        for f in files:
            if f.endswith(".parquet"):
                with open(os.path.join(dirpath, f), "rb") as fh:
                    out[os.path.join(rel, f)] = hashlib.sha256(fh.read()).hexdigest()
    return out


def test_restatement_leaves_other_days_byte_identical(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    src = TripSources(spark, folder)
    ws = Workspace.fresh(spark, "restate")
    ws.staging.append(src.staging, "staging")
    build_full(src.staging, src.zones, src.payments, ws.mart)
    inside = {f"pickup_date={d}" for d in ["2026-03-20", "2026-03-21"]}
    before = _digest(ws.mart, inside)
    extra = src.staging.where(F.to_date("lpep_pickup_datetime") == "2026-03-20")
    ws.staging.append(extra, "csv")
    grown = ws.staging.read(spark, keep_partition=True)
    restate_days(grown, src.zones, src.payments, ws.mart, "2026-03-20", "2026-03-21")
    assert _digest(ws.mart, inside) == before
    restated = read_mart(spark, ws.mart).where(F.to_date("lpep_pickup_datetime").isin("2026-03-20", "2026-03-21"))
    want = build_mart(grown.where(F.col("pickup_date").isin("2026-03-20", "2026-03-21")), src.zones, src.payments)
    assert Counter(map(tuple, restated.collect())) == Counter(map(tuple, want.collect()))
    once = Counter(map(tuple, read_mart(spark, ws.mart).collect()))
    restate_days(grown, src.zones, src.payments, ws.mart, "2026-03-20", "2026-03-21")
    assert Counter(map(tuple, read_mart(spark, ws.mart).collect())) == once


def test_staging_table_unions_roots(spark):
    ws = Workspace.fresh(spark, "roots")
    table = StagingTable(ws.at("staging"))
    table.append(spark.createDataFrame([_trip(_at(10))], STAGING_SCHEMA), "staging")
    table.append(spark.createDataFrame([_trip(_at(10)), _trip(None)], STAGING_SCHEMA), "csv")
    assert table.read(spark).count() == 3
    assert {r.origin for r in table.read_tagged(spark).collect()} == {"staging", "csv"}


def test_mart_names_and_repeated_lookup_ids(spark):
    zones = spark.createDataFrame([(1, "B", "Zone one", "S"), (1, "B", "Zone one again", "S"), (2, "B", "N/A", "S")],
                                  "LocationID long, Borough string, Zone string, service_zone string")
    payments = spark.createDataFrame([(1, "Credit Card"), (5, "Unknown")], "payment_type long, description string")
    rows = [_trip(_at(10)), _trip(_at(11))]
    base = dict(zip(STAGING_COLUMNS, rows[1]))
    base.update(PULocationID=999, DOLocationID=None, payment_type=7)
    trips = spark.createDataFrame([rows[0], tuple(base[c] for c in STAGING_COLUMNS)], STAGING_SCHEMA)
    got = build_mart(trips, zones, payments).select("pu_location_id", "pu_zone", "do_zone", "payment_type").collect()
    assert Counter(map(tuple, got)) == Counter({(1, "Zone one", "N/A", "Credit Card"): 1,
                                                (1, "Zone one again", "N/A", "Credit Card"): 1,
                                                (999, None, None, None): 1})


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scans_read_only_needed_columns(spark):
    import re
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(reports.daily_zone_trips(spark, folder))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert "struct<lpep_pickup_datetime:timestamp,PULocationID:bigint>" in schemas
    assert plan.count("BroadcastHashJoin") == 1
    assert "struct<VendorID:bigint>" not in schemas and "ReadSchema: struct<VendorID" not in plan


def test_increment_pushes_the_cutoff_into_the_scan(spark):
    zones, payments = _lookups(spark)
    ws = Workspace.fresh(spark, "pushdown")
    ws.staging.append(spark.createDataFrame([_trip(_at(10)), _trip(_at(11))], STAGING_SCHEMA), "staging")
    build_full(ws.staging.read(spark), zones, payments, ws.mart)
    from tripwright.operators.incremental import newer_than
    plan = _plan(newer_than(ws.staging.read(spark, keep_partition=True), mart_cutoff(spark, ws.mart)))
    assert "PushedFilters: [IsNotNull(lpep_pickup_datetime), GreaterThan(lpep_pickup_datetime," in plan


def test_restating_a_day_that_became_empty_clears_it(spark):
    zones, payments = _lookups(spark)
    ws = Workspace.fresh(spark, "emptied")
    days = [dt.datetime(2025, 1, d, 12, tzinfo=UTC) for d in (1, 2, 3)]
    build_full(spark.createDataFrame([_trip(p) for p in days], STAGING_SCHEMA), zones, payments, ws.mart)
    ws.staging.append(spark.createDataFrame([_trip(days[0])], STAGING_SCHEMA), "staging")
    restate_days(ws.staging.read(spark, keep_partition=True), zones, payments, ws.mart, "2025-01-02", "2025-01-03")
    assert [r.lpep_pickup_datetime.day for r in read_mart(spark, ws.mart).collect()] == [1]
    assert mart_cutoff(spark, ws.mart) == int(days[0].timestamp()) * 1_000_000


def test_added_staging_columns_reach_the_mart(spark):
    zones, payments = _lookups(spark)
    staging = spark.createDataFrame([_trip(_at(10))], STAGING_SCHEMA).withColumn("new fee", F.lit(2.5))
    mart = build_mart(staging, zones, payments)
    at = mart.columns.index("new fee")
    assert mart.columns[at - 1] == "congestion_surcharge" and mart.drop("new fee").columns == MART_COLUMNS
    assert mart.first()["new fee"] == 2.5


def test_files_of_a_large_day_cover_separate_ranges(spark):
    zones, payments = _lookups(spark)
    ws = Workspace.fresh(spark, "ranges")
    trips = spark.createDataFrame([_trip(_at(10, i % 60), vendor=i % 40) for i in range(4000)], STAGING_SCHEMA)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        build_full(trips, zones, payments, ws.mart)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spans = sorted((r.lo, r.hi) for r in read_mart(spark, ws.mart).groupBy(F.input_file_name()).agg(
        F.min("vendor_id").alias("lo"), F.max("vendor_id").alias("hi")).collect())
    assert len(spans) > 1 and all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_added_columns_of_any_name_pass_through(spark, sf0001):
    src = TripSources(spark, sf0001)
    names = ["airport.fee", "_pu_id", "_pay_code", "_lookup_id", "_description", "a`b", "Zone", "LocationID", "description"]
    staging = src.staging.select("*", *[F.lit(i).alias(name) for i, name in enumerate(names)])
    mart = build_mart(staging, src.zones, src.payments)
    assert [c for c in mart.columns if c not in MART_COLUMNS] == names
    rows = mart.select(*[F.col("`" + n.replace("`", "``") + "`") for n in names]).distinct().collect()
    assert [tuple(r) for r in rows] == [tuple(range(len(names)))]
    known = build_mart(src.staging, src.zones, src.payments)
    assert mart.select(*MART_COLUMNS).exceptAll(known).count() == 0 == known.exceptAll(mart.select(*MART_COLUMNS)).count()


def test_increment_that_breaks_off_adds_all_or_nothing(spark, sf0001, monkeypatch):
    src = TripSources(spark, sf0001)
    ws = Workspace.fresh(spark, "broken_increment")
    day = dt.datetime(2026, 3, 1, tzinfo=UTC)
    first = spark.createDataFrame([_trip(day), _trip(day)], STAGING_SCHEMA)
    grown = first.union(spark.createDataFrame([_trip(day + dt.timedelta(days=i), i) for i in (1, 1, 2, 3)], STAGING_SCHEMA))
    increment(spark, first, src.zones, src.payments, ws.mart)
    # Breaks off before the commit: readers see the first run's rows, and the cut-off stays.
    run = write_increment(spark, grown, src.zones, src.payments, ws.mart)
    assert read_mart(spark, ws.mart).count() == 2
    # Breaks off between two moves: the next reader finds all rows.
    monkeypatch.setattr(changes, "finish", lambda *_: None)
    publish_increment(spark, ws.mart, run)
    monkeypatch.undo()
    source, target = spark.read.parquet(f"{run}/moves").first()
    os.makedirs(os.path.dirname(_local(target)), exist_ok=True)
    os.rename(_local(source), _local(target))
    assert read_mart(spark, ws.mart).count() == 6
    assert increment(spark, grown, src.zones, src.payments, ws.mart) == "incremental"
    assert Counter(r.vendor_id for r in read_mart(spark, ws.mart).collect()) == {1: 4, 2: 1, 3: 1}
