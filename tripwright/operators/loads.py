"""All-or-nothing loads of parsed drop records into day-partitioned staging.

The parsed records are written once to a table of their own, which cuts the
lineage and lets every later step (quarantine, outcome report, staging
append) read them without parsing again.  A run date with any bad record of a
source appends nothing from that source; the bad records go to the
quarantine table with their text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.operators.staging import StagingTable
from tripwright.schema import STAGING_COLUMNS

QUARANTINE_COLUMNS = ["source", "run_date", "file_name", "position", "reason", "column", "text"]
OUTCOME_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("run_date", T.DateType()),
    T.StructField("status", T.StringType()), T.StructField("records", T.LongType()),
    T.StructField("bad_records", T.LongType()), T.StructField("rows_loaded", T.LongType()),
])


@dataclass
class LoadPaths:
    parsed: str
    quarantine: str
    outcomes: str


def persist_records(spark: SparkSession, records: DataFrame, path: str) -> DataFrame:
    """Write parsed records once, partitioned by source and run date, and read them back."""
    records.write.mode("overwrite").partitionBy("source", "run_date").parquet(path)
    return spark.read.schema(records.schema).parquet(path)


def outcomes(records: DataFrame) -> DataFrame:
    """Per source and run date: records, bad records, rows loaded and the status."""
    per = records.groupBy("source", "run_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(F.col("reason").isNotNull(), 1).otherwise(0)).cast("long").alias("bad_records"))
    status = F.when(F.col("bad_records") > 0, F.lit("failed")).otherwise(F.lit("loaded"))
    loaded = F.when(F.col("bad_records") > 0, F.lit(0)).otherwise(F.col("records")).cast("long")
    return per.select("source", "run_date", status.alias("status"), "records", "bad_records",
                      loaded.alias("rows_loaded"))


def good_rows(records: DataFrame, failed: list[tuple]) -> DataFrame:
    """Staging rows (and source) of every good record whose (source, run date) did not fail."""
    ok = records.where(F.col("reason").isNull())
    for source, run_date in failed:
        ok = ok.where(~((F.col("source") == source) & (F.col("run_date") == F.lit(run_date))))
    return ok.select("source", *STAGING_COLUMNS)


def recover_failed(spark: SparkSession, records: DataFrame, staging: StagingTable, paths: LoadPaths) -> DataFrame:
    """Append the good records of every source and run date whose load failed; set the bad ones aside.

    Dates that loaded are left alone, so with the earlier loads each good record is in staging
    once.  Returns the outcome rows of the recovered dates, with the rows now loaded.
    """
    staging.create(spark)
    parsed = persist_records(spark, records, paths.parsed)
    failed = outcomes(parsed).where(F.col("status") == "failed").collect()
    for source in sorted({r["source"] for r in failed}):
        dates = [r["run_date"] for r in failed if r["source"] == source]
        of_source = parsed.where((F.col("source") == source) & F.col("run_date").isin(dates))
        staging.append(of_source.where(F.col("reason").isNull()), source)
        of_source.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS) \
            .write.mode("append").partitionBy("source", "run_date").parquet(paths.quarantine)
    rows = [(r["source"], r["run_date"], "recovered", r["records"], r["bad_records"], r["records"] - r["bad_records"])
            for r in failed]
    recovered = spark.createDataFrame(rows, OUTCOME_SCHEMA)
    recovered.write.mode("append").parquet(paths.outcomes)
    return recovered


def load_records(spark: SparkSession, records: DataFrame, staging: StagingTable, paths: LoadPaths) -> DataFrame:
    """Quarantine bad records, append good run dates to staging by source, record outcomes.

    The outcome table has one row per source and run date, so it is collected
    and the failed pairs filter the append as literals.  Returns this load's
    outcome rows (source, run_date, status, records, bad_records, rows_loaded).
    """
    staging.create(spark)
    parsed = persist_records(spark, records, paths.parsed)
    result = outcomes(parsed).collect()
    outcome = spark.createDataFrame(result, OUTCOME_SCHEMA)
    failed = [(r["source"], r["run_date"]) for r in result if r["status"] == "failed"]
    if failed:
        bad = parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
        bad.write.mode("append").partitionBy("source", "run_date").parquet(paths.quarantine)
    good = good_rows(parsed, failed)
    for source in sorted({r["source"] for r in result if r["status"] == "loaded" and r["records"] > 0}):
        staging.append(good.where(F.col("source") == source), source)
    outcome.write.mode("append").parquet(paths.outcomes)
    return outcome
