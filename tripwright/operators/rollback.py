"""Taking a load out of staging again, for a run date that was loaded twice.

A load keeps the records it parsed, so the rows that it appended are known.  Each is taken out
as often as the load appended it; which of several equal rows goes makes no difference.  So trips
that were repeated before stay as often repeated, also where compaction has since merged files.
Only pickup days with such rows are rewritten.

The load's record moves away in the same change that takes its rows out, so a load is undone
once, however often this runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwright.operators import changes
from tripwright.operators.loads import LoadPaths, good_rows, outcomes
from tripwright.operators.staging import StagingTable
from tripwright.schema import PARTITION_COLUMN, STAGING_COLUMNS
from tripwright.session import folders_matching
from tripwright.sources.partitioned import with_pickup_date, write_day_partitioned


def without(stored: DataFrame, taken: DataFrame) -> DataFrame:
    """The rows of `stored`, each less often by its copies in `taken`; NULLs count as equal."""
    rows = stored.select(*STAGING_COLUMNS, F.lit(0).alias("_taken")).unionByName(taken.select(*STAGING_COLUMNS, F.lit(1).alias("_taken")))
    # Equal rows are counted one after the other, those of `taken` first; none is held in memory.
    equal = Window.partitionBy(*STAGING_COLUMNS).orderBy(F.desc("_taken")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = rows.withColumn("_number", F.count(F.lit(1)).over(equal)).withColumn("_gone", F.sum("_taken").over(equal))
    return counted.where((F.col("_taken") == 0) & (F.col("_number") > 2 * F.col("_gone"))).select(*STAGING_COLUMNS)


def undo_load(spark: SparkSession, staging: StagingTable, paths: LoadPaths) -> None:
    """Take out of staging what one load appended; sources whose load failed appended nothing."""
    root = staging.root.rstrip("/")
    changes.finish(spark, root)
    if not folders_matching(spark, f"{paths.parsed}/source=*"):
        return
    parsed = spark.read.parquet(paths.parsed)
    failed = [(r["source"], r["run_date"]) for r in outcomes(parsed).where("status = 'failed'").collect()]
    appended = with_pickup_date(good_rows(parsed, failed))
    days: dict[str, list] = {}
    for source, day in appended.select("source", F.col(PARTITION_COLUMN).cast("string")).distinct().collect():
        days.setdefault(source, []).append(f"{PARTITION_COLUMN}={day or '__HIVE_DEFAULT_PARTITION__'}")
    run, old = changes.new_change(root), []
    for source, folders in days.items():
        files = [name for name in changes.data_files(spark, staging.path(source)) if name.split("/")[0] in folders]
        stored = spark.read.schema(appended.select(*STAGING_COLUMNS).schema).parquet(*[f"{staging.path(source)}/{name}" for name in files])
        write_day_partitioned(without(stored, appended.where(F.col("source") == source)), f"{run}/new/{source}", "append")
        old += [f"{source}/{name}" for name in files]
    changes.swap(spark, root, run, old, also=[(paths.parsed, f"{run}/undone")])
