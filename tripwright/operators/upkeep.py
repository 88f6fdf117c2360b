"""Upkeep of a stored mart between its daily runs.

* `recluster` restores the order by vendor and pickup zone that many small additions break up;
* `add_missing` adds staging rows that the daily runs' cut-off shut out;
* `rename_zones` carries a corrected zone list into trips that are already stored.

Each finds the pickup days or files that need it, leaves all others unwritten, and takes effect
as one change (`operators.changes`), so a run that breaks off loses and repeats no row.  Run
again, each finds nothing left to do.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwright.operators import changes
from tripwright.operators.incremental import read_mart, write_mart
from tripwright.operators.mart import add_names, name_zones, quoted, transform
from tripwright.schema import MART_CLUSTER_KEYS, PARTITION_COLUMN

ZONE_NAMES = ["pu_zone", "do_zone"]
#: The part of a data file's name that all files of one write share.
WRITE_ID = r"part-\d+-([0-9a-f-]{36})"


def _files_by_day(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """The data files of a table, by the folder of their pickup day."""
    days = defaultdict(list)
    for name in changes.data_files(spark, root):
        days[name.split("/")[0]].append(name)
    return days


def _rows_of(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """The rows of some files, with every column that any of them has."""
    return spark.read.option("mergeSchema", "true").option("basePath", root).parquet(*[f"{root}/{name}" for name in names])


def _days(values: list) -> Column:
    """Whether a row's pickup day is one of `values`, where None stands for rows without a pickup."""
    day = F.col(PARTITION_COLUMN)
    known = day.isin([value for value in values if value is not None])
    return known | day.isNull() if None in values else known


def scattered_files(spark: SparkSession, path: str) -> list[str]:
    """Files whose vendors and pickup zones overlap those of other writes on their day.

    One write keeps the ranges of its files apart.  Only days that several writes filled are
    looked at, and of those just the cluster keys are read.  Files whose ranges touch form a
    group, and a group from several writes is scattered.
    """
    root = path.rstrip("/")
    mixed = []
    for names in _files_by_day(spark, root).values():
        if len({write for name in names for write in re.findall(WRITE_ID, name)}) > 1:
            mixed += names
    if not mixed:
        return []
    key = F.struct(*MART_CLUSTER_KEYS)
    name = F.substring_index("_metadata.file_path", "/", -2)
    ranges = (_rows_of(spark, root, mixed).select(PARTITION_COLUMN, name.alias("name"), key.alias("key"))
              .groupBy(PARTITION_COLUMN, "name").agg(F.min("key").alias("low"), F.max("key").alias("high")))
    in_order = Window.partitionBy(PARTITION_COLUMN).orderBy("low", "high", "name")
    reached = F.max("high").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.withColumn("starts", F.when(F.col("low") <= reached, 0).otherwise(1))
    groups = starts.withColumn("group", F.sum("starts").over(in_order)).withColumn("write", F.regexp_extract("name", WRITE_ID, 1))
    several = F.min("write") != F.max("write")
    found = groups.groupBy(PARTITION_COLUMN, "group").agg(F.collect_list("name").alias("names"), several.alias("several")).where("several")
    return [row["name"] for row in found.select(F.explode("names").alias("name")).collect()]


def recluster(spark: SparkSession, path: str) -> int:
    """Rewrite scattered files in cluster order; returns how many files were replaced."""
    root = path.rstrip("/")
    changes.finish(spark, root)
    old = scattered_files(spark, root)
    if old:
        run = changes.new_change(root)
        write_mart(_rows_of(spark, root, old), f"{run}/new", "append")
        changes.swap(spark, root, run, old)
    return len(old)


def add_missing(spark: SparkSession, staging: DataFrame, zones: DataFrame, payments: DataFrame, path: str) -> None:
    """Add each trip that the mart holds less often than staging, as often as it is missing.

    Every mart row comes from one staging row and keeps its pickup, so only days with fewer rows
    in the mart are compared.  Zone names don't count in the comparison: trips stored under a
    zone's former name are not missing.  `staging` keeps its partition column.
    """
    mart = read_mart(spark, path, keep_partition=True)
    sizes = staging.select(PARTITION_COLUMN, F.lit(1).alias("n")).unionAll(mart.select(PARTITION_COLUMN, F.lit(-1)))
    short = [row[0] for row in sizes.groupBy(PARTITION_COLUMN).agg(F.sum("n").alias("n")).where("n > 0").collect()]
    if not short:
        return
    wanted = add_names(transform(staging.where(_days(short))), zones, payments, ["payment_type"])
    missing = wanted.exceptAll(mart.where(_days(short)).select(*wanted.columns))
    run = changes.new_change(path.rstrip("/"))
    write_mart(name_zones(missing, zones), f"{run}/new", "append")
    changes.swap(spark, path.rstrip("/"), run, [])


def rename_zones(spark: SparkSession, zones: DataFrame, path: str) -> list[str]:
    """Give stored trips the zone names of `zones`, by id; returns the day folders that were rewritten."""
    root = path.rstrip("/")
    pairs = read_mart(spark, root, keep_partition=True).groupBy(PARTITION_COLUMN, "pu_location_id", "do_location_id", *ZONE_NAMES).agg(F.lit(1))
    stored = pairs.select(PARTITION_COLUMN, "pu_location_id", "do_location_id", *[F.col(name).alias(f"stored_{name}") for name in ZONE_NAMES])
    same = F.lit(True)
    for name in ZONE_NAMES:
        same = same & F.col(name).eqNullSafe(F.col(f"stored_{name}"))
    days = name_zones(stored, zones).where(~same).select(F.col(PARTITION_COLUMN).cast("string")).distinct().collect()
    folders = sorted(f"{PARTITION_COLUMN}={row[0] or '__HIVE_DEFAULT_PARTITION__'}" for row in days)
    if folders:
        files = _files_by_day(spark, root)
        old = [name for folder in folders for name in files[folder]]
        rows = _rows_of(spark, root, old)
        renamed = name_zones(rows.drop(*ZONE_NAMES), zones).select(*[quoted(c) for c in rows.columns])
        run = changes.new_change(root)
        write_mart(renamed, f"{run}/new", "append")
        changes.swap(spark, root, run, old)
    return folders
