"""Odd drop contents, made up for the tests, and repeated runs of landing and recovery."""

import datetime as dt
import re

from pyspark.sql import functions as F

from tripwright.functions.csv_text import split_fields
from tripwright.operators import drops
from tripwright.operators.landing import land
from tripwright.operators.loads import recover_failed
from tripwright.plans.workspace import Workspace
from tripwright.schema import LANDED_SCHEMA

DAY = dt.date(2026, 3, 29)


def _files(spark, *contents):
    return spark.createDataFrame([(i, DAY, f"{i}.json", c) for i, c in enumerate(contents)],
                                 "file_id long, run_date date, file_name string, content string")


def _no_lines(spark):
    return spark.createDataFrame([], "line_id long, run_date date, file_name string, line_no int, line string")


def test_elements_that_are_not_objects_are_bad_records(spark):
    files = _files(spark, "[null]", '["{\\"VendorID\\":1}"]', '[{"VendorID":1},5]', '[{"VendorID":1.0}]', "{}", "[]",
                   '[{"VendorID":1,"VendorID":2},3]')
    got = {(r.file_name, r.position): (r.reason, r.VendorID) for r in drops.json_records(files).collect()}
    assert got == {
        ("0.json", 0): ("not_object", None), ("1.json", 0): ("not_object", None),
        ("2.json", 0): (None, 1), ("2.json", 1): ("not_object", None), ("3.json", 0): ("bad_value", None),
        ("4.json", None): ("not_array", None), ("6.json", 0): ("bad_value", None), ("6.json", 1): ("not_object", None)}


def test_exploded_elements_stay_json(spark):
    files = _files(spark, '["a", null, 1.0, "x\\"y", {"k": null}]')
    got = [r.record for r in drops.ndjson_records(files).orderBy("ordinal").collect()]
    assert got == ['"a"', "null", "1.0", '"x\\"y"', '{"k":null}']


def test_numbers_keep_their_spelling(spark):
    record = '{"a":2.50,"b":1e400,"c":"say \\"1.50\\", 2.0","d":[1.0,{"e":-0.0}],"f":100000000.0,"g":12345678901234567890.10,"h":null}'
    got = [r.record for r in drops.ndjson_records(_files(spark, f"[{record}, 1.50, -0]")).orderBy("ordinal").collect()]
    assert got == [record, "1.50", "-0"]
    texts = [f'{{"ehail_fee": {x}}}' for x in ("2.50", "100000000.0", '"1.0"', "[0.10]", '"\\u00011.0"')]
    loaded = drops.json_records(_files(spark, f"[{','.join(texts)}]", *[f"[{t}]" for t in texts])).orderBy("file_name", "position").collect()
    expected = ["2.50", "100000000.0", "1.0", "[0.10]", "\u00011.0"]
    assert [r.ehail_fee for r in loaded[5:]] == expected
    # A file that holds the escaped mark itself is read with its numbers respelled.
    assert [float(r.ehail_fee) for r in loaded[:2]] == [2.5, 1e8] and loaded[4].ehail_fee == expected[4]


def test_very_long_csv_fields_and_lines_split(spark):
    lines = spark.createDataFrame([('"' + 'x""' * 100_000 + '",b',), ("," * 100_000,)], "line string")
    quoted, commas = [r[0] for r in lines.select(split_fields(F.col("line"))).collect()]
    assert quoted == ['x"' * 100_000, "b"] and commas == [None] * 100_001


def test_landing_again_after_an_interrupted_run_keeps_one_object(spark):
    ws = Workspace.fresh(spark, "interrupted")
    files = _files(spark, '[{"a":1},{"a":2}]', "[null]")
    empty = spark.createDataFrame([], LANDED_SCHEMA)
    for attempt in ("1", "2"):
        # The inventory is lost after the first attempt, as if the run had ended before writing it.
        empty.write.mode("overwrite").parquet(ws.inventory)
        status = land(spark, _no_lines(spark), files, ws.inventory, ws.landing, ws.landing_decisions(attempt))
        assert {r.file_name: r.status for r in status.collect()} == {"0.json": "landed", "1.json": "rejected"}
    assert sorted(r.value for r in spark.read.option("recursiveFileLookup", "true").text(ws.landing).select("value").collect()) == ['{"a":1}', '{"a":2}']


def test_recovery_appends_good_records_of_failed_dates_only(spark):
    ws = Workspace.fresh(spark, "recover")
    good = _files(spark, '[{"VendorID":7}]').withColumn("run_date", F.date_add("run_date", 1))
    records = drops.json_records(_files(spark, '[{"VendorID":1},{"VendorID":"x"}]').union(good))
    outcome = recover_failed(spark, records, ws.staging, ws.load_paths("r")).collect()
    assert [(r.run_date, r.rows_loaded, r.bad_records) for r in outcome] == [(DAY, 1, 1)]
    assert [r.VendorID for r in ws.staging.read(spark).collect()] == [1]
    assert spark.read.parquet(ws.load_paths("r").quarantine).select("text").first()[0] == '{"VendorID":"x"}'


def test_no_generated_method_of_the_parsers_is_too_large_to_compile(spark, capsys):
    # The JVM interprets methods of more than 8000 bytes, which takes many times longer.
    lines = spark.createDataFrame([(dt.date(2026, 3, 29), "a.csv", 2, "1,2")], "run_date date, file_name string, line_no int, line string")
    items = spark.createDataFrame([(dt.date(2026, 3, 29), "a.json", False, 0, "{}", True)],
                                  "run_date date, file_name string, whole_file boolean, position long, text string, is_object boolean")
    for records in (drops.csv_records(lines), drops.json_item_records(items)):
        records.explain("codegen")
        sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
        assert sizes and max(sizes) <= 8000
