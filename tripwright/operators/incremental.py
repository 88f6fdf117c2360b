"""Full and incremental builds of the day-partitioned, clustered mart.

A full build replaces the mart.  An incremental run appends only the staging
rows whose pickup is strictly later than the mart's latest pickup (the
cut-off, read from the mart itself); rows at or below it and NULL pickups
never enter.  The cut-off is found from the newest day partition only, and
staging is read with a partition filter from the cut-off's day on, so an
increment touches only recent partitions.  An increment enters the mart as one
change: a run that breaks off while it writes adds nothing and leaves the cut-off
as it was, and one that breaks off later is finished by the next reader or run.  An existing but empty mart admits
every non-NULL pickup.  A restatement rebuilds chosen day partitions from
staging and leaves every other partition as it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.operators import changes
from tripwright.operators.lookups import is_small
from tripwright.operators.mart import build_mart
from tripwright.schema import MART_CLUSTER_KEYS, MART_RENAMES, MART_SCHEMA, PARTITION_COLUMN, PICKUP
from tripwright.session import folders_matching, path_exists
from tripwright.sources.partitioned import (
    clear_days, day_range_filter, in_ranges, read_day_partitioned, stored_days, write_day_partitioned,
)


def read_mart(spark: SparkSession, path: str, keep_partition: bool = False) -> DataFrame:
    if changes.unfinished(spark, path):
        changes.finish(spark, path)
    return read_day_partitioned(spark, path, MART_SCHEMA, keep_partition)


def mart_exists(spark: SparkSession, path: str) -> bool:
    """Whether a mart, possibly empty, was written; some sessions write no success marker."""
    root = path.rstrip("/")
    return path_exists(spark, f"{root}/_SUCCESS") or bool(folders_matching(spark, f"{root}/{PARTITION_COLUMN}=*"))


def mart_cutoff(spark: SparkSession, path: str) -> int | None:
    """The mart's largest non-NULL pickup as microseconds since the epoch, or None if empty.

    Only the newest day partition that holds rows is read.
    """
    mart = read_mart(spark, path, keep_partition=True)
    for day in reversed(stored_days(spark, path)):
        latest = mart.where(F.col(PARTITION_COLUMN) == F.lit(day).cast("date")).agg(F.max(F.unix_micros(PICKUP))).first()[0]
        if latest is not None:
            return latest
    return None


def write_mart(mart: DataFrame, path: str, mode: str, dynamic: bool = False) -> None:
    write_day_partitioned(mart, path, mode, cluster_keys=MART_CLUSTER_KEYS, dynamic=dynamic)


def write_built(staging: DataFrame, zones: DataFrame, payments: DataFrame, path: str, mode: str, dynamic: bool = False) -> None:
    """Write the mart of staging rows.

    The rows are dealt to their ranges before they become mart rows, unless a lookup is so large
    that its join would deal them anew.
    """
    ranged = is_small(zones) and is_small(payments)
    if ranged:
        staging_names = {new: old for old, new in MART_RENAMES}
        staging = in_ranges(staging, [staging_names[key] for key in MART_CLUSTER_KEYS])
    write_day_partitioned(build_mart(staging, zones, payments), path, mode, cluster_keys=MART_CLUSTER_KEYS, dynamic=dynamic, ranged=ranged)


def build_full(staging: DataFrame, zones: DataFrame, payments: DataFrame, path: str) -> None:
    """Replace the mart wholly with the mart of all staging rows."""
    write_built(staging, zones, payments, path, "overwrite")


def newer_than(staging: DataFrame, cutoff_micros: int | None) -> DataFrame:
    """Staging rows strictly newer than the cut-off; with a partitioned staging, only recent days are read."""
    if cutoff_micros is None:
        return staging.where(F.col(PICKUP).isNotNull())
    cutoff = F.timestamp_micros(F.lit(cutoff_micros))
    rows = staging.where(F.col(PICKUP) > cutoff)
    if PARTITION_COLUMN in staging.columns:
        cutoff_day = dt.date(1970, 1, 1) + dt.timedelta(microseconds=cutoff_micros)
        rows = rows.where(F.col(PARTITION_COLUMN) >= F.lit(cutoff_day.isoformat()).cast("date"))
    return rows


def increment(spark: SparkSession, staging: DataFrame, zones: DataFrame, payments: DataFrame, path: str) -> str:
    """One mart run: a full build if there is no mart yet, else an append of newer rows.

    Returns "full" or "incremental".
    """
    if not mart_exists(spark, path):
        build_full(staging, zones, payments, path)
        return "full"
    publish_increment(spark, path, write_increment(spark, staging, zones, payments, path))
    return "incremental"


def write_increment(spark: SparkSession, staging: DataFrame, zones: DataFrame, payments: DataFrame, path: str) -> str:
    """Write the mart rows newer than the cut-off where no reader sees them; returns their run's folder."""
    run = changes.new_change(path.rstrip("/"))
    rows = newer_than(staging, mart_cutoff(spark, path))
    write_built(rows, zones, payments, f"{run}/new", "append")
    return run


def publish_increment(spark: SparkSession, path: str, run: str) -> None:
    """Add a written increment to the mart, all of it or nothing."""
    changes.swap(spark, path.rstrip("/"), run, [])


def restate_days(staging: DataFrame, zones: DataFrame, payments: DataFrame, path: str,
                 first_day: str, last_day: str) -> None:
    """Rebuild the mart's day partitions first_day..last_day from staging; others stay untouched.

    Days of the range that staging no longer holds become empty.
    """
    spark = staging.sparkSession
    rows = staging.where(day_range_filter(first_day, last_day))
    filled = {r[0].isoformat() for r in rows.select(PARTITION_COLUMN).distinct().collect()}
    write_built(rows, zones, payments, path, "overwrite", dynamic=True)
    clear_days(spark, path, MART_SCHEMA,
               [day for day in stored_days(spark, path) if first_day <= day <= last_day and day not in filled])


def zone_day_trips(mart: DataFrame, vendor_id: int, pu_location_id: int, first_day: str, last_day: str) -> DataFrame:
    """Mart rows of one vendor and pickup zone over UTC pickup days first_day..last_day.

    `mart` keeps its partition column: the day range prunes partitions, and vendor and zone
    skip files and row groups by the mart's cluster order.
    """
    rows = mart.where(day_range_filter(first_day, last_day))
    return rows.where((F.col("vendor_id") == vendor_id) & (F.col("pu_location_id") == pu_location_id)).drop(PARTITION_COLUMN)
