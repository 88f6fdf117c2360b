"""Mart jobs: the full build, the restatement of chosen pickup days and a look-up in the stored mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwright.operators import drops
from tripwright.operators.incremental import build_full, read_mart, restate_days, zone_day_trips
from tripwright.operators.loads import load_records
from tripwright.operators.lookups import conform_zones, reload_lookup
from tripwright.operators.upkeep import rename_zones
from tripwright.plans.sql import MART_CTE, MART_SELECT, PICKUP_DATE
from tripwright.plans.workspace import Workspace
from tripwright.schema import PARTITION_COLUMN
from tripwright.sources.tables import TripSources


def trip_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart wholly from staging as a day-partitioned, clustered table and read it back."""
    src = TripSources(spark, data_dir)
    ws = Workspace.fresh(spark, "mart_build")
    build_full(src.staging, src.zones, src.payments, ws.mart)
    return read_mart(spark, ws.mart)


def mart_day_restatement(spark: SparkSession, data_dir: str, first_day: str, last_day: str) -> DataFrame:
    """Restate pickup days first_day..last_day of the mart after staging has grown.

    The mart is first built from the given staging; staging then grows by the
    daily CSV and JSON loads, and only the day partitions in the range are
    rebuilt from the grown staging.  Returns the whole mart afterwards.
    """
    src = TripSources(spark, data_dir)
    ws = Workspace.fresh(spark, "restatement")
    ws.seed_staging(src)
    build_full(src.staging, src.zones, src.payments, ws.mart)
    load_records(spark, drops.drop_records(src.csv_lines, src.json_files), ws.staging, ws.load_paths("drops"))
    grown = ws.staging.read(spark, keep_partition=True)
    restate_days(grown, src.zones, src.payments, ws.mart, first_day, last_day)
    return read_mart(spark, ws.mart)


def mart_rebuild(spark: SparkSession, staging_path: str, zones: DataFrame, payments: DataFrame, mart_path: str) -> DataFrame:
    """Replace the mart from a stored staging table, with whatever columns its files have gained."""
    build_full(spark.read.option("mergeSchema", "true").parquet(staging_path), zones, payments, mart_path)
    return spark.read.parquet(mart_path).drop(PARTITION_COLUMN)


def roll_out_zones(spark: SparkSession, ws: Workspace, zones: DataFrame) -> DataFrame:
    """Replace the zone lookup by a corrected list and rename the stored mart's trips; returns the mart.

    The mart is renamed last, from the stored lookup, so a run that breaks off can be repeated."""
    reload_lookup(conform_zones(zones), ws.zones)
    rename_zones(spark, ws.read_zones(spark), ws.mart)
    return read_mart(spark, ws.mart)


def mart_zone_day_lookup(spark: SparkSession, data_dir: str, vendor_id: int = 2, pu_location_id: int = 132,
                         first_day: str = "2026-03-10", last_day: str = "2026-03-16") -> DataFrame:
    """Trips of one vendor and pickup zone over a range of UTC pickup days, read from the stored mart."""
    src = TripSources(spark, data_dir)
    ws = Workspace.fresh(spark, "zone_day_lookup")
    build_full(src.staging, src.zones, src.payments, ws.mart)
    return zone_day_trips(read_mart(spark, ws.mart, keep_partition=True), vendor_id, pu_location_id, first_day, last_day)


# Trips of vendor 2 from pickup zone 132 over one week.
MART_ZONE_DAY_LOOKUP_SQL = (f"{MART_CTE}\n{MART_SELECT} WHERE vendor_id = 2 AND pu_location_id = 132\n"
                            f"  AND {PICKUP_DATE} BETWEEN DATE '2026-03-10' AND DATE '2026-03-16'")
