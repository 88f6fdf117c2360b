"""The staging table: one logical table over several day-partitioned roots.

Each origin (the initial load, CSV loads, JSON loads, the stream) appends
under a root of its own, and readers see the union.  Separate roots keep a
streaming file sink's commit log from hiding batch appends, and let reports
tell rows apart by origin without a column in the table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.operators import changes, compaction
from tripwright.schema import PARTITION_COLUMN, STAGING_COLUMNS, STAGING_SCHEMA
from tripwright.session import path_exists
from tripwright.sources.partitioned import read_day_partitioned, with_pickup_date, write_day_partitioned

ORIGINS = ["staging", "csv", "json", "stream"]


@dataclass
class StagingTable:
    root: str
    origins: list[str] = field(default_factory=lambda: list(ORIGINS))

    def path(self, origin: str) -> str:
        return f"{self.root.rstrip('/')}/{origin}"

    def exists(self, spark: SparkSession) -> bool:
        return any(path_exists(spark, self.path(o)) for o in self.origins)

    def create(self, spark: SparkSession) -> None:
        """Make the table, without rows, unless it exists."""
        if not self.exists(spark):
            self.append(spark.createDataFrame([], STAGING_SCHEMA), self.origins[0])

    def append(self, rows: DataFrame, origin: str) -> None:
        write_day_partitioned(rows.select(*STAGING_COLUMNS), self.path(origin), "append")

    def compact(self, spark: SparkSession, small_bytes: int = compaction.SMALL_BYTES) -> None:
        """Pack the small files of each day and origin into few, without changing a row."""
        changes.finish(spark, self.root)
        if compaction.prepare(spark, self.root, self.origins, small_bytes):
            changes.finish(spark, self.root)

    def _present(self, spark: SparkSession) -> list[str]:
        return [o for o in self.origins if path_exists(spark, self.path(o))]

    def read(self, spark: SparkSession, keep_partition: bool = False) -> DataFrame:
        """All rows of every origin, columns bound by name."""
        return self.read_tagged(spark, keep_partition).drop("origin")

    def read_tagged(self, spark: SparkSession, keep_partition: bool = False) -> DataFrame:
        if changes.unfinished(spark, self.root):
            changes.finish(spark, self.root)
        frames = [read_day_partitioned(spark, self.path(o), STAGING_SCHEMA, keep_partition=True)
                  .withColumn("origin", F.lit(o)) for o in self._present(spark)]
        if not frames:
            raise FileNotFoundError(f"staging table {self.root} does not exist")
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out if keep_partition else out.drop(PARTITION_COLUMN)


def partition_counts(tagged: DataFrame) -> DataFrame:
    """Rows per UTC pickup day and origin."""
    if PARTITION_COLUMN not in tagged.columns:
        tagged = with_pickup_date(tagged)
    return tagged.groupBy(PARTITION_COLUMN, "origin").agg(F.count(F.lit(1)).alias("rows"))


def deduplicate(staging: DataFrame) -> DataFrame:
    """One row per group of rows equal in all 20 columns (NULLs equal)."""
    return staging.select(*STAGING_COLUMNS).dropDuplicates()
