"""Where one run of a job keeps its tables, below the cluster's shared folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripwright.operators.loads import LoadPaths
from tripwright.operators.lookups import conform_payments, conform_zones, reload_lookup
from tripwright.operators.staging import StagingTable
from tripwright.schema import LANDED_SCHEMA
from tripwright.session import new_run_folder
from tripwright.sources.tables import TripSources


@dataclass
class Workspace:
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Workspace":
        return cls(new_run_folder(spark, label))

    def at(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def staging(self) -> StagingTable:
        return StagingTable(self.at("staging"))

    @property
    def mart(self) -> str:
        return self.at("mart")

    @property
    def zones(self) -> str:
        return self.at("lookups", "taxi_zone")

    @property
    def payments(self) -> str:
        return self.at("lookups", "payment_type")

    @property
    def landing(self) -> str:
        return self.at("landing", "objects")

    @property
    def inventory(self) -> str:
        return self.at("landing", "inventory")

    @property
    def dead_letters(self) -> str:
        return self.at("dead_letters")

    def checkpoint(self, name: str) -> str:
        return self.at("checkpoints", name)

    def load_paths(self, label: str) -> LoadPaths:
        return LoadPaths(parsed=self.at("work", "parsed", label), quarantine=self.at("quarantine"),
                         outcomes=self.at("load_outcomes"))

    def landing_decisions(self, label: str) -> str:
        return self.at("work", "landing_decisions", label)

    def read_zones(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.zones)

    def read_payments(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.payments)

    def reload_lookups(self, src: TripSources) -> None:
        self.reload_lookup_tables(src.zones, src.payments)

    def reload_lookup_tables(self, zones: DataFrame, payments: DataFrame) -> None:
        reload_lookup(conform_zones(zones), self.zones)
        reload_lookup(conform_payments(payments), self.payments)

    def seed_inventory(self, src: TripSources) -> None:
        src.landed.select([f.name for f in LANDED_SCHEMA.fields]).write.mode("overwrite").parquet(self.inventory)

    def seed_staging(self, src: TripSources) -> None:
        self.staging.append(src.staging, "staging")
