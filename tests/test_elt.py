"""Landing and the daily ELT against a plain-Python run of the same rules."""

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import brute
from tripwright.operators.landing import land
from tripwright.sources.objects import numbered_lines
from tripwright.operators.mart import build_mart
from tripwright.plans import elt
from tripwright.plans.workspace import Workspace
from tripwright.schema import STAGING_SCHEMA
from tripwright.sources.tables import TripSources


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _per_date_loads(spark, folder):
    """run_date -> {source: (ok, [staging tuples])}."""
    src = TripSources(spark, folder)
    out = {}
    for r in src.csv_lines.where("line_no > 1").collect():
        out.setdefault(r.run_date, {}).setdefault("csv", []).append(brute.csv_record(r.line))
    for r in src.json_files.collect():
        out.setdefault(r.run_date, {}).setdefault("json", [])
        out[r.run_date]["json"].extend(rec[1:] for rec in brute.json_file_records(r.file_name, r.content))
    return {d: {s: (all(x[0] is None for x in recs), [x[2] for x in recs]) for s, recs in by.items()}
            for d, by in out.items()}


def _simulate(spark, folder, rerun_last=False):
    """(staging bag, rows that entered the mart) after the daily runs."""
    staging = Counter(tuple(r) for r in TripSources(spark, folder).staging.collect())
    entered = Counter(staging)
    loads = _per_date_loads(spark, folder)
    dates = sorted(loads)
    for day in dates + ([dates[-1]] if rerun_last else []):
        ok = True
        for source in ("csv", "json"):
            good, rows = loads[day].get(source, (True, []))
            ok = ok and good
            if good:
                staging.update(rows)
        if ok:
            # Rows above the cut-off cannot be in the mart yet, so every copy enters.
            cutoff = max(r[1] for r in entered if r[1] is not None)
            entered.update(Counter({r: n for r, n in staging.items() if r[1] is not None and r[1] > cutoff}))
    return staging, entered


def test_daily_elt_mart(spark, folder):
    _, entered = _simulate(spark, folder)
    want = build_mart(spark.createDataFrame(list(entered.elements()), STAGING_SCHEMA),
                      *[TripSources(spark, folder).table(t) for t in ("taxi_zones", "payment_types")])
    got = elt.daily_elt(spark, folder)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_daily_elt_rerun_staging(spark, folder):
    staging, _ = _simulate(spark, folder, rerun_last=True)
    assert Counter(map(tuple, elt.daily_elt_rerun(spark, folder).collect())) == staging


def test_watermark_loss(spark, folder):
    staging, entered = _simulate(spark, folder)
    lost = Counter()
    for row, n in (staging - entered).items():
        lost[None if row[1] is None else row[1].date()] += n
    got = {r.pickup_date: r.lost for r in elt.watermark_loss_report(spark, folder).collect()}
    assert got == dict(lost) and got


def test_landing_decisions_and_second_run(spark, folder):
    src = TripSources(spark, folder)
    landed = {r.object_name for r in src.landed.collect()}
    want = {}
    for (run_date, name), lines in _group_lines(src).items():
        obj = f"csv/{run_date.isoformat()}/{name}"
        want[obj] = ("skipped", False, None) if obj in landed else ("landed", False, lines - 1)
    for r in src.json_files.collect():
        obj = f"json/{r.run_date.isoformat()}/{r.file_name}"
        if obj in landed:
            want[obj] = ("skipped", False, None)
        elif r.file_name.endswith(".json"):
            try:
                value = brute.parse_json(r.content)
                ok = isinstance(value, list) and all(isinstance(v, list) and all(isinstance(p, tuple) for p in v)
                                                     for v in value)
            except ValueError:
                ok = False
            want[obj] = ("landed", True, len(value)) if ok else ("rejected", False, None)
        else:
            lines = [x[:-1] if x.endswith("\r") else x for x in r.content.split("\n")]
            want[obj] = ("landed", False, sum(1 for x in lines if x != ""))
    ws = Workspace.fresh(spark, "landing_test")
    ws.seed_inventory(src)
    first = land(spark, src.csv_lines, src.json_files, ws.inventory, ws.landing, ws.landing_decisions("1"))
    assert {r.object_name: (r.status, r.converted, r.records) for r in first.collect()} == want
    second = land(spark, src.csv_lines, src.json_files, ws.inventory, ws.landing, ws.landing_decisions("2"))
    statuses = Counter(r.status for r in second.collect())
    assert statuses["landed"] == 0
    converted = [o for o, v in want.items() if v[1] and v[2]][0]
    _, day, name = converted.split("/")
    text = numbered_lines(spark, f"{ws.landing}/{converted}").orderBy("line_no").collect()
    content = src.json_files.where((F.col("file_name") == name) & (F.col("run_date") == day)).first().content
    assert [json.loads(r.line) for r in text] == json.loads(content)
    for r in src.csv_lines.select("run_date", "file_name").distinct().collect():
        name = f"csv/{r.run_date}/{r.file_name}"
        if want[name][0] == "landed":
            lines = src.csv_lines.where((F.col("file_name") == r.file_name) & (F.col("run_date") == r.run_date)).orderBy("line_no")
            with open(f"{ws.landing}/{name}".removeprefix("file:"), "rb") as file:
                assert file.read() == "".join(x.line + "\n" for x in lines.collect()).encode()
    for r in src.json_files.where("file_name not like '%.json'").collect():
        if want[name := f"json/{r.run_date}/{r.file_name}"][0] == "landed":
            with open(f"{ws.landing}/{name}".removeprefix("file:"), "rb") as file:
                assert file.read() == r.content.encode()


def _group_lines(src):
    counts = Counter()
    for r in src.csv_lines.select("run_date", "file_name").collect():
        counts[(r.run_date, r.file_name)] += 1
    return counts
