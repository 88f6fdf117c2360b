"""Read the trip tables by name from a folder of Parquet files, with fixed schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripwright.schema import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One source table, read with its declared schema (no inference)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


@dataclass
class TripSources:
    """The source tables of one data folder, read lazily by name."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def staging(self) -> DataFrame:
        return self.table("trip_staging")

    @property
    def zones(self) -> DataFrame:
        return self.table("taxi_zones")

    @property
    def payments(self) -> DataFrame:
        return self.table("payment_types")

    @property
    def csv_lines(self) -> DataFrame:
        return self.table("trip_csv_lines")

    @property
    def json_files(self) -> DataFrame:
        return self.table("trip_json_files")

    @property
    def messages(self) -> DataFrame:
        return self.table("trip_messages")

    @property
    def landed(self) -> DataFrame:
        return self.table("landed_objects")
