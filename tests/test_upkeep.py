"""Upkeep of the stored mart and the rollback of a load, on small made-up trips."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripwright.operators import changes
from tripwright.operators.incremental import build_full, read_mart, write_mart
from tripwright.operators.loads import load_records
from tripwright.operators.mart import build_mart
from tripwright.operators.rollback import undo_load, without
from tripwright.operators.upkeep import add_missing, recluster, rename_zones, scattered_files
from tripwright.operators.drops import drop_records
from tripwright.plans.workspace import Workspace
from tripwright.schema import PICKUP, STAGING_COLUMNS, STAGING_SCHEMA
from tripwright.sources.partitioned import with_pickup_date
from tripwright.sources.tables import TripSources

START = dt.datetime(2026, 3, 1, 12, 0, 0, 7, tzinfo=dt.timezone.utc)


def _trips(spark, numbers):
    """Trips over two days and without a pickup; some hold only NULLs besides their vendor."""
    empty = dict.fromkeys(STAGING_COLUMNS)
    rows = [empty | {"VendorID": i % 3 or None, PICKUP: START + dt.timedelta(days=i % 2) if i % 5 else None, "PULocationID": i % 4 or None,
                     "DOLocationID": 2, "payment_type": [1, None, 9][i % 3], "congestion_surcharge": ["", None][i % 2]} for i in numbers]
    return spark.createDataFrame([tuple(r.values()) for r in rows], STAGING_SCHEMA)


@pytest.fixture()
def lookups(spark):
    zones = spark.createDataFrame([(1, "B", "One", "S"), (2, "B", "Two", "S")], "LocationID long, Borough string, Zone string, service_zone string")
    return zones, spark.createDataFrame([(1, "Credit Card")], "payment_type long, description string")


@pytest.fixture()
def mart(spark, lookups):
    path = Workspace.fresh(spark, "upkeep").mart
    build_full(_trips(spark, range(20)), *lookups, path)
    return path


def _bag(df):
    return Counter(map(tuple, df.collect()))


def test_reclustering_packs_additions_and_changes_no_row(spark, lookups, mart):
    for number in range(6):
        write_mart(build_mart(_trips(spark, range(number, 20, 2)), *lookups), mart, "append")
    before, files = _bag(read_mart(spark, mart)), changes.data_files(spark, mart)
    assert recluster(spark, mart) > 0
    assert _bag(read_mart(spark, mart)) == before
    build_full(_trips(spark, [*range(20), *[i for n in range(6) for i in range(n, 20, 2)]]), *lookups, f"{mart}_anew")
    one_zone = lambda path: read_mart(spark, path).where("vendor_id = 1 AND pu_location_id = 1").select("_metadata.file_name").distinct().count()
    assert len(changes.data_files(spark, mart)) < len(files)
    assert one_zone(mart) <= one_zone(f"{mart}_anew")
    assert scattered_files(spark, mart) == [] and recluster(spark, mart) == 0


def test_reclustering_leaves_days_and_ranges_in_order(spark, lookups, mart):
    far = _trips(spark, [1]).withColumn("VendorID", F.lit(99).cast("long"))
    write_mart(build_mart(far, *lookups), mart, "append")
    assert scattered_files(spark, mart) == []


def test_missing_trips_enter_as_often_as_they_are_missing(spark, lookups, mart):
    grown = with_pickup_date(_trips(spark, [*range(20), 3, 3, 5, 21]))
    add_missing(spark, grown, *lookups, mart)
    expected = _bag(build_mart(grown.drop("pickup_date"), *lookups))
    assert _bag(read_mart(spark, mart)) == expected
    files = changes.data_files(spark, mart)
    add_missing(spark, grown, *lookups, mart)
    assert changes.data_files(spark, mart) == files


def test_trips_under_a_former_zone_name_are_not_missing(spark, lookups, mart):
    zones, payments = lookups
    renamed = zones.withColumn("Zone", F.concat("Zone", F.lit(" new")))
    add_missing(spark, with_pickup_date(_trips(spark, [*range(20), 1])), renamed, payments, mart)
    assert read_mart(spark, mart).count() == 21


def test_renamed_zones_reach_only_the_days_that_hold_them(spark, lookups, mart):
    zones, payments = lookups
    corrected = spark.createDataFrame([(1, "B", "Uno", "S"), (2, "B", "Two", "S")], zones.schema)
    folders = rename_zones(spark, corrected, mart)
    # Zone 1 is used by trips of odd numbers, which lie on the second day or lack a pickup.
    assert folders == ["pickup_date=2026-03-02", "pickup_date=__HIVE_DEFAULT_PARTITION__"]
    assert _bag(read_mart(spark, mart)) == _bag(build_mart(_trips(spark, range(20)), corrected, payments))
    assert rename_zones(spark, corrected, mart) == []


def test_a_load_is_undone_once_and_repeated_trips_stay(spark, sf0001):
    src, ws = TripSources(spark, sf0001), Workspace.fresh(spark, "undo")
    for label in ("first", "again"):
        load_records(spark, drop_records(src.csv_lines, src.json_files), ws.staging, ws.load_paths(label))
        if label == "first":
            ws.staging.append(ws.staging.read(spark).limit(5), "csv")
            before = _bag(ws.staging.read(spark))
    assert sum(_bag(ws.staging.read(spark)).values()) > sum(before.values())
    ws.staging.compact(spark)
    for _ in range(2):
        undo_load(spark, ws.staging, ws.load_paths("again"))
        assert _bag(ws.staging.read(spark)) == before


def test_rows_are_taken_out_by_one_shuffle(spark, capsys):
    def trips(*vendors):
        return spark.createDataFrame([(v, *[None] * 19) for v in vendors], STAGING_SCHEMA)

    left = without(trips(1, 1, 1, 2, 2, None, 3), trips(1, 2, 2, 2, None, 4))
    left.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert sorted(r.VendorID for r in left.collect()) == [1, 1, 3]
