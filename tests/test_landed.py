"""The landing area: read back in splits, rebuilt into staging, and masters that land once."""

import datetime as dt
import os
from collections import Counter

import pytest

from tests.compare import assert_same_bag
from tripwright.operators.landing import land
from tripwright.plans import loading
from tripwright.plans.workspace import Workspace
from tripwright.schema import LANDED_SCHEMA, PAYMENT_SCHEMA, ZONE_SCHEMA
from tripwright.sources.objects import numbered_lines

DAY = dt.date(2026, 3, 29)


def _workspace(spark, label):
    ws = Workspace.fresh(spark, label)
    spark.createDataFrame([], LANDED_SCHEMA).write.parquet(ws.inventory)
    return ws


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_rebuilt_staging_equals_the_loads(spark, name):
    path = os.path.join(os.environ["TEST_DATA_DIR"], name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} folder")
    assert_same_bag(loading.staging_rebuild_from_landing(spark, path), path, loading.STAGING_REBUILD_FROM_LANDING_SQL)


def test_rejected_file_fails_its_date_and_rebuilding_again_adds_nothing(spark):
    # Made-up drops: one good file for each date, and a rejected one for the first.
    ws = _workspace(spark, "rejected")
    files = [(DAY, "a b%.json", '[{"VendorID": 1}]'), (DAY, "bad.json", '{"VendorID": 2}'), (DAY + dt.timedelta(1), "c.txt", '{"VendorID": 3}\r\n\n{"VendorID": 3}')]
    json_files = spark.createDataFrame([(i, *f) for i, f in enumerate(files)], "file_id long, run_date date, file_name string, content string")
    header = (0, DAY, "x.csv", 1, "h")
    lines = spark.createDataFrame([header, (1, DAY, "x.csv", 2, "4" + "," * 19 + "\r")], "line_id long, run_date date, file_name string, line_no int, line string")
    land(spark, lines, json_files, ws.inventory, ws.landing, ws.landing_decisions("1"))
    for label in ("first", "second"):
        assert sorted(r.VendorID for r in loading.rebuild_staging(spark, ws, label).collect()) == [3, 3, 4]
    failed = spark.read.parquet(ws.load_paths("first").outcomes).where("status = 'failed'").select("source", "run_date").distinct().collect()
    assert [tuple(r) for r in failed] == [("json", DAY)]


def test_lines_keep_their_numbers_across_splits(spark, tmp_path):
    texts = {"a.csv": [f"line {i}" + "x" * (i % 50) for i in range(5000)], "b.csv": ["", "one\r", ""], "empty.csv": []}
    for name, lines in texts.items():
        (tmp_path / name).write_bytes("".join(line + "\n" for line in lines).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7001")
    try:
        found = numbered_lines(spark, str(tmp_path))
        assert found.rdd.getNumPartitions() > 1
        got = Counter((r.file_name, r.line_no, r.line) for r in found.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == Counter((name, i, line) for name, lines in texts.items() for i, line in enumerate(lines, 1))


def test_master_lands_once_and_keeps_every_character(spark):
    ws = _workspace(spark, "masters")
    zones = [(1, "N/A", 'a "quoted", text', None), (2, "", " outer spaces ", "line\nbreak\r\nand more"), (3, None, "É", '"'), (None, "null", "NULL", "\\")]
    payments = [(1, "Credit, card"), (2, None), (3, "")]
    edited = [(1, "edited", "edited", "edited")]
    for master in (zones, edited):
        names = loading.reload_from_landed_masters(spark, ws, spark.createDataFrame(master, ZONE_SCHEMA), spark.createDataFrame(payments, PAYMENT_SCHEMA))
        assert names == ("master/taxi_zone_lookup.csv", "master/payment_type.csv")
        assert Counter(map(tuple, ws.read_zones(spark).collect())) == Counter(zones)
        assert Counter(map(tuple, ws.read_payments(spark).collect())) == Counter(payments)
    assert spark.read.parquet(ws.inventory).count() == 2
