"""File readers: a drop folder and master CSVs written here read back exactly."""

import os
import tempfile
from collections import Counter

from tripwright.sources.drops import read_csv_drop, read_json_drop, read_payment_master, read_zone_master
from tripwright.sources.tables import TripSources


def _write_drop(src, root):
    files = {}
    for r in src.csv_lines.collect():
        files.setdefault((r.run_date, r.file_name), []).append((r.line_no, r.line))
    for (day, name), lines in files.items():
        folder = os.path.join(root, day.isoformat(), "csv")
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write("".join(line + "\n" for _, line in sorted(lines)))
    for r in src.json_files.collect():
        folder = os.path.join(root, r.run_date.isoformat(), "json")
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, r.file_name), "w", newline="") as fh:
            fh.write(r.content)
    return sorted({day for day, _ in files})


def test_drop_folder_round_trip(spark, sf0001):
    src = TripSources(spark, sf0001)
    root = tempfile.mkdtemp(prefix="drop-")
    days = _write_drop(src, root)
    for day in days:
        got = Counter((r.run_date, r.file_name, r.line_no, r.line)
                      for r in read_csv_drop(spark, root, day).collect())
        want = Counter((r.run_date, r.file_name, r.line_no, r.line)
                       for r in src.csv_lines.where(f"run_date = date'{day}'").collect())
        assert got == want
        got = Counter((r.file_name, r.content) for r in read_json_drop(spark, root, day).collect())
        want = Counter((r.file_name, r.content) for r in src.json_files.where(f"run_date = date'{day}'").collect())
        assert got == want


def test_master_csv_round_trip(spark, sf0001):
    src = TripSources(spark, sf0001)
    root = tempfile.mkdtemp(prefix="master-")
    keep_spaces = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    src.zones.coalesce(1).write.options(**keep_spaces).csv(os.path.join(root, "zones"))
    src.payments.coalesce(1).write.option("header", "true").csv(os.path.join(root, "payments"))
    zones = read_zone_master(spark, os.path.join(root, "zones"))
    assert dict(zones.dtypes)["LocationID"] == "bigint"
    assert Counter(map(tuple, zones.collect())) == Counter(map(tuple, src.zones.collect()))
    assert Counter(map(tuple, read_payment_master(spark, os.path.join(root, "payments")).collect())) == \
        Counter(map(tuple, src.payments.collect()))


def test_daily_runs_from_a_drop_folder_equal_runs_from_tables(spark, sf0001):
    from tripwright.operators.incremental import read_mart
    from tripwright.plans import elt

    src = TripSources(spark, sf0001)
    root = tempfile.mkdtemp(prefix="drop-")
    days = _write_drop(src, root)
    keep_spaces = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    src.zones.coalesce(1).write.options(**keep_spaces).csv(os.path.join(root, "master", "zones"))
    src.payments.coalesce(1).write.options(**keep_spaces).csv(os.path.join(root, "master", "payments"))
    ws = elt.start(spark, src, "from_files")
    runs = [elt.run_drop_folder(spark, ws, root, day, os.path.join(root, "master", "zones"),
                                os.path.join(root, "master", "payments")) for day in days]
    assert [r["mart_step"] for r in runs].count("skipped") >= 1
    from_tables = elt.daily_elt(spark, sf0001)
    assert Counter(map(tuple, read_mart(spark, ws.mart).collect())) == Counter(map(tuple, from_tables.collect()))


def test_hidden_files_in_a_drop_folder_are_ignored(spark, sf0001):
    src = TripSources(spark, sf0001)
    root = tempfile.mkdtemp(prefix="drop-")
    days = _write_drop(src, root)
    folder = os.path.join(root, days[0].isoformat(), "csv")
    # Made-up stray files that a listing skips: a hidden one and an underscore one.
    for name in (".partial.csv", "_SUCCESS"):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("not,a,drop\n")
    names = {r.file_name for r in read_csv_drop(spark, root, days[0]).select("file_name").distinct().collect()}
    assert ".partial.csv" not in names and "_SUCCESS" not in names and names


def test_missing_drop_folder_is_an_error(spark):
    import datetime as dt

    import pytest
    from pyspark.errors import AnalysisException
    with pytest.raises(AnalysisException):
        read_csv_drop(spark, tempfile.mkdtemp(prefix="drop-"), dt.date(2026, 1, 1)).count()
