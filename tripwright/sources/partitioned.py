"""Day-partitioned Parquet tables: staging and the mart.

Both are partitioned by the UTC day of pickup (`pickup_date`, NULL pickups in
their own partition).  Staging writes go through a rebalance on the day:
adaptive execution sizes the write tasks from the data, splits a large day over
many tasks and merges small days, so a hot day never lands in one task and
small days do not scatter into many small files.  The mart is clustered
instead: rows are range-partitioned and sorted by (day, vendor, pickup
location, pickup time), so the files of a large day cover separate ranges and
readers skip files and row groups by vendor and location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.functions.time import utc_date
from tripwright.schema import PARTITION_COLUMN, PICKUP, with_partition
from tripwright.session import folders_matching


def with_pickup_date(df: DataFrame, ts: str = PICKUP) -> DataFrame:
    return df.withColumn(PARTITION_COLUMN, utc_date(ts))


def in_ranges(df: DataFrame, cluster_keys: list[str], ts: str = PICKUP) -> DataFrame:
    """Rows dealt to tasks by ranges of day, cluster keys and time.

    The ranges are found by computing every row once more, so costly columns are best added afterwards.
    """
    return with_pickup_date(df, ts).repartitionByRange(PARTITION_COLUMN, *cluster_keys, ts)


def write_day_partitioned(df: DataFrame, path: str, mode: str, cluster_keys: list[str] | None = None,
                          ts: str = PICKUP, dynamic: bool = False, ranged: bool = False) -> None:
    """Write `df` partitioned by UTC pickup day, optionally clustered within each day.

    `dynamic=True` replaces only the day partitions present in `df`; `ranged=True` tells that its
    rows are `in_ranges` of the cluster keys already.
    """
    if cluster_keys:
        out = with_pickup_date(df, ts) if ranged else in_ranges(df, cluster_keys, ts)
        out = out.sortWithinPartitions(PARTITION_COLUMN, *cluster_keys, ts)
    else:
        out = with_pickup_date(df, ts).hint("rebalance", PARTITION_COLUMN)
    writer = out.write.mode(mode).partitionBy(PARTITION_COLUMN)
    writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static").parquet(path)


def stored_days(spark: SparkSession, path: str) -> list[str]:
    """The pickup days that have a partition, ascending, from the folder names alone."""
    names = folders_matching(spark, f"{path.rstrip('/')}/{PARTITION_COLUMN}=*")
    return sorted(day for name in names if (day := name.split("=", 1)[1])[:1].isdigit())


def clear_days(spark: SparkSession, path: str, schema: T.StructType, days: list[str]) -> None:
    """Replace the partitions of `days` by empty ones."""
    for day in days:
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{PARTITION_COLUMN}={day}")


def read_day_partitioned(spark: SparkSession, path: str, schema: T.StructType,
                         keep_partition: bool = False) -> DataFrame:
    """Read a day-partitioned table with its schema; `pickup_date` typed as a date."""
    df = spark.read.schema(with_partition(schema)).parquet(path)
    columns = [*schema.fieldNames(), PARTITION_COLUMN] if keep_partition else schema.fieldNames()
    return df.select(*columns)


def day_range_filter(first_day: str, last_day: str) -> F.Column:
    """Partition predicate for UTC pickup days `first_day`..`last_day` inclusive."""
    return F.col(PARTITION_COLUMN).between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
