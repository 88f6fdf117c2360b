"""Readers of daily drop folders and master CSV files.

A drop folder holds one subfolder per run date, `<root>/<yyyy-MM-dd>/csv` and
`<root>/<yyyy-MM-dd>/json`, and the master lists under `<root>/master`.  The
readers return the same shapes as the drop tables (`trip_csv_lines`,
`trip_json_files`), so landing, loads and the daily runs work on either.  A
missing folder is an error.  CSV files are read in splits by many tasks; a JSON
file is read whole, so it must fit in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.operators.lookups import conform_payments, conform_zones
from tripwright.schema import PAYMENT_SCHEMA, ZONE_SCHEMA
from tripwright.sources.objects import numbered_lines


def _files(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, content) of every file directly in `folder`."""
    return (spark.read.format("text").option("wholetext", "true").option("recursiveFileLookup", "false")
            .load(folder).select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content")))


def _day_folder(root: str, run_date: dt.date, kind: str) -> str:
    return f"{root.rstrip('/')}/{run_date.isoformat()}/{kind}"


def read_csv_drop(spark: SparkSession, root: str, run_date: dt.date) -> DataFrame:
    """The lines of one run date's CSV files: line_id, run_date, file_name, line_no (1-based), line.

    A final newline ends the last line; a carriage return before it stays part
    of the line text, as in the drop table.
    """
    lines = numbered_lines(spark, _day_folder(root, run_date, "csv"))
    day = F.lit(run_date.isoformat()).cast("date")
    return lines.select(F.xxhash64(day, "file_name", "line_no").alias("line_id"), day.alias("run_date"), "file_name",
                        F.col("line_no").cast("int").alias("line_no"), "line")


def read_json_drop(spark: SparkSession, root: str, run_date: dt.date) -> DataFrame:
    """One row per file of one run date's JSON folder: file_id, run_date, file_name, content."""
    files = _files(spark, _day_folder(root, run_date, "json"))
    day = F.lit(run_date.isoformat()).cast("date")
    return files.select(F.xxhash64(day, "file_name").alias("file_id"), day.alias("run_date"), "file_name", "content")


def read_master_csv(spark: SparkSession, path: str) -> DataFrame:
    """A master CSV with a header, names and types inferred (ids widened to 64 bits by the conformers).

    Values keep leading and trailing spaces, and the text N/A stays text.
    """
    return (spark.read.option("header", "true").option("inferSchema", "true")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(path))


def read_zone_master(spark: SparkSession, path: str) -> DataFrame:
    return conform_zones(read_master_csv(spark, path))


def read_payment_master(spark: SparkSession, path: str) -> DataFrame:
    return conform_payments(read_master_csv(spark, path))


#: Stands for an empty field, which is NULL, so that quoted empty text stays text.
_NO_VALUE = "\u0000"


def read_landed_master(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A master list as it landed; quoted fields may hold line breaks."""
    options = {"header": "true", "multiLine": "true", "escape": '"', "nullValue": _NO_VALUE, "emptyValue": "", "mode": "FAILFAST",
               "lineSep": "\n", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxCharsPerColumn": "-1"}
    return spark.read.schema(schema).options(**options).csv(path)


def read_landed_zones(spark: SparkSession, path: str) -> DataFrame:
    return read_landed_master(spark, path, ZONE_SCHEMA)


def read_landed_payments(spark: SparkSession, path: str) -> DataFrame:
    return read_landed_master(spark, path, PAYMENT_SCHEMA)
