"""Compaction keeps every row, also when it breaks off, and later writes still append."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripwright.operators import changes, compaction
from tripwright.plans.workspace import Workspace
from tripwright.schema import PICKUP, STAGING_COLUMNS, STAGING_SCHEMA
from tripwright.streaming.sinks import write_batch
from tripwright.sources.partitioned import with_pickup_date

START = dt.datetime(2026, 3, 1, 12, 0, 0, 7, tzinfo=dt.timezone.utc)


def _trips(spark, load):
    """Made-up trips over three days and without a pickup; every load repeats them."""
    empty = dict.fromkeys(STAGING_COLUMNS)
    rows = [empty | {"VendorID": i % 2, PICKUP: START + dt.timedelta(days=i % 3) if i % 4 else None, "congestion_surcharge": ["", None, "2.50"][i % 3]} for i in range(12)]
    return spark.createDataFrame([tuple(r.values()) for r in [*rows, empty | {"VendorID": load}]], STAGING_SCHEMA)


def _batch(spark, ws, query, number):
    write_batch(with_pickup_date(_trips(spark, number)), ws.staging.path("stream"), query, number, ["pickup_date"])


@pytest.fixture()
def ws(spark):
    ws = Workspace.fresh(spark, "compaction")
    for load in range(3):
        ws.staging.append(_trips(spark, load), "csv")
        _batch(spark, ws, "q", load)
    return ws


def _bag(spark, ws):
    return Counter(map(tuple, ws.staging.read(spark).collect()))


def _files(spark, ws):
    return Counter(n.split("/")[0] for n in compaction.data_files(spark, ws.staging.path("csv")))


def test_rows_stay_and_days_have_fewer_files(spark, ws):
    rows, files = _bag(spark, ws), _files(spark, ws)
    ws.staging.compact(spark)
    assert _bag(spark, ws) == rows and sum(rows.values()) == 6 * 13
    assert set(_files(spark, ws)) == set(files) and all(n == 1 < files[day] for day, n in _files(spark, ws).items())
    stream = compaction.data_files(spark, ws.staging.path("stream"))
    assert {n.split("ingest_query=")[1].rsplit("/", 1)[0] for n in stream} == {"compacted/ingest_batch=0", "q/ingest_batch=2"}
    before = compaction.data_files(spark, ws.staging.root)
    ws.staging.compact(spark)
    assert _bag(spark, ws) == rows and compaction.data_files(spark, ws.staging.root) == before


def test_loads_and_replayed_batches_after_compaction(spark, ws):
    rows = _bag(spark, ws)
    ws.staging.compact(spark)
    _batch(spark, ws, "q", 2)
    assert _bag(spark, ws) == rows
    _batch(spark, ws, "q", 3)
    ws.staging.append(_trips(spark, 9), "csv")
    ws.staging.compact(spark)
    assert _bag(spark, ws) == rows + Counter(map(tuple, _trips(spark, 3).collect())) + Counter(map(tuple, _trips(spark, 9).collect()))


@pytest.mark.parametrize("moved", [0, 1, 4])
def test_broken_runs_lose_and_repeat_nothing(spark, ws, monkeypatch, moved):
    rows = _bag(spark, ws)
    run = compaction.prepare(spark, ws.staging.root, ws.staging.origins)
    moves = spark.read.parquet(f"{run}/moves").collect()
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(run).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for source, target in moves[len(moves) - moved:]:
        files.mkdirs(path(target).getParent())
        assert files.rename(path(source), path(target))
    assert _bag(spark, ws) == rows
    assert not changes.unfinished(spark, ws.staging.root)


def test_run_that_never_committed_changes_nothing(spark, ws, monkeypatch):
    rows = _bag(spark, ws)
    run = compaction.prepare(spark, ws.staging.root, ws.staging.origins)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    path(run).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(path(f"{run}/moves"), path(f"{run}/draft"))
    assert _bag(spark, ws) == rows


def test_added_columns_survive(spark, ws):
    more = with_pickup_date(_trips(spark, 5)).withColumn("airport_fee", F.lit(1.5))
    more.write.mode("append").partitionBy("pickup_date").parquet(ws.staging.path("csv"))
    ws.staging.compact(spark)
    merged = spark.read.option("mergeSchema", "true").parquet(ws.staging.path("csv"))
    assert merged.where("airport_fee = 1.5").count() == 13
