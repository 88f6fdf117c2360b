"""The daily ELT: for each run date, land the drop, load it, reload lookups, grow the mart.

A run date's CSV and JSON loads are each all-or-nothing and independent; the
mart step runs only when every load of the run succeeded, and appends the
grown staging rows newer than the mart's cut-off.  Each run's outcome is
recorded in the `elt_runs` table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.operators import drops
from tripwright.operators.incremental import build_full, increment, read_mart
from tripwright.operators.landing import land, stored_items
from tripwright.operators.loads import load_records
from tripwright.operators.rollback import undo_load
from tripwright.operators.upkeep import add_missing
from tripwright.plans.sql import STAGING_COLUMN_LIST, checked_messages_sql, loaded_rows_sql, mart_cte
from tripwright.plans.streams import ingest_targets, messages_of
from tripwright.plans.workspace import Workspace
from tripwright.schema import PARTITION_COLUMN, TABLE_SCHEMAS
from tripwright.sources.drops import read_csv_drop, read_json_drop, read_payment_master, read_zone_master
from tripwright.sources.tables import TripSources
from tripwright.streaming.ingest import ingest_available


def run_dates(src: TripSources) -> list[dt.date]:
    """Every run date of the CSV and JSON drops, ascending (one value per day)."""
    dates = src.csv_lines.select("run_date").union(src.json_files.select("run_date")).distinct()
    return sorted(r[0] for r in dates.collect())


def start(spark: SparkSession, src: TripSources, label: str) -> Workspace:
    """A fresh workspace: staging holds the given rows and the mart is built over them."""
    ws = Workspace.fresh(spark, label)
    ws.seed_staging(src)
    ws.seed_inventory(src)
    ws.reload_lookups(src)
    build_full(src.staging, ws.read_zones(spark), ws.read_payments(spark), ws.mart)
    return ws


def run_day(spark: SparkSession, src: TripSources, ws: Workspace, run_date: dt.date) -> dict:
    """One daily run over the drop tables' rows of `run_date`."""
    day = F.lit(run_date.isoformat()).cast("date")
    return run_drop(spark, ws, run_date, src.csv_lines.where(F.col("run_date") == day),
                    src.json_files.where(F.col("run_date") == day), src.zones, src.payments)


def run_drop_folder(spark: SparkSession, ws: Workspace, drop_root: str, run_date: dt.date,
                    zone_master: str, payment_master: str) -> dict:
    """One daily run over the files of a drop folder and the master CSV files."""
    return run_drop(spark, ws, run_date, read_csv_drop(spark, drop_root, run_date),
                    read_json_drop(spark, drop_root, run_date),
                    read_zone_master(spark, zone_master), read_payment_master(spark, payment_master))


def run_drop(spark: SparkSession, ws: Workspace, run_date: dt.date, csv_lines: DataFrame, json_files: DataFrame,
             zones: DataFrame, payments: DataFrame) -> dict:
    """Land the date's files, load CSV and JSON, reload lookups, then the mart step if all loads succeeded."""
    label = f"{run_date.isoformat()}-{dt.datetime.now(dt.timezone.utc).strftime('%H%M%S%f')}"
    items = stored_items(spark, json_files, f"{ws.landing_decisions(label)}-items")
    land(spark, csv_lines, json_files, ws.inventory, ws.landing, ws.landing_decisions(label), items)
    records = drops.csv_records(csv_lines).unionByName(drops.json_item_records(items))
    outcome = load_records(spark, records, ws.staging, ws.load_paths(label))
    statuses = {r["source"]: r["status"] for r in outcome.select("source", "status").collect()}
    ws.reload_lookup_tables(zones, payments)
    loads_ok = all(s == "loaded" for s in statuses.values())
    mart_step = "skipped"
    if loads_ok:
        mart_step = increment(spark, ws.staging.read(spark, keep_partition=True),
                              ws.read_zones(spark), ws.read_payments(spark), ws.mart)
    run = {"run_date": run_date, "csv_load": statuses.get("csv", "loaded"),
           "json_load": statuses.get("json", "loaded"), "mart_step": mart_step}
    spark.createDataFrame([run], "run_date date, csv_load string, json_load string, mart_step string") \
        .write.mode("append").parquet(ws.at("elt_runs"))
    return run | {"load": label}


@dataclass
class DropsByDate:
    """The source tables with the two drop tables re-read from copies partitioned by run date,
    so that each daily run reads only its own date's partition."""

    src: TripSources
    csv_lines: DataFrame
    json_files: DataFrame

    def __getattr__(self, name: str):
        return getattr(self.src, name)


def by_run_date(spark: SparkSession, src: TripSources, ws: Workspace) -> DropsByDate:
    """Write the drop tables once, partitioned by run date, and read them back."""
    copies = {}
    for name, df in (("trip_csv_lines", src.csv_lines), ("trip_json_files", src.json_files)):
        path = ws.at("work", "drops", name)
        df.hint("rebalance", "run_date").write.mode("overwrite").partitionBy("run_date").parquet(path)
        copies[name] = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path).select(*TABLE_SCHEMAS[name].fieldNames())
    return DropsByDate(src, copies["trip_csv_lines"], copies["trip_json_files"])


def run_all(spark: SparkSession, data_dir: str, label: str = "daily_elt") -> tuple[DropsByDate, Workspace]:
    src = TripSources(spark, data_dir)
    ws = start(spark, src, label)
    drops_by_date = by_run_date(spark, src, ws)
    for run_date in run_dates(drops_by_date):
        run_day(spark, drops_by_date, ws, run_date)
    return drops_by_date, ws


def daily_elt(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart after the daily runs of every run date, in order."""
    _, ws = run_all(spark, data_dir)
    return read_mart(spark, ws.mart)


def daily_elt_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging after the daily runs and a retry of the last run date."""
    src, ws = run_all(spark, data_dir, "daily_elt_rerun")
    run_day(spark, src, ws, run_dates(src)[-1])
    return ws.staging.read(spark)


def mart_late_row_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart after the daily runs, with every staging row that their cut-off shut out added,
    those included that the stream brought."""
    _, ws = run_all(spark, data_dir, "late_rows")
    ingest_available(spark, messages_of(spark, data_dir), ingest_targets(ws))
    add_missing(spark, ws.staging.read(spark, keep_partition=True), ws.read_zones(spark), ws.read_payments(spark), ws.mart)
    return read_mart(spark, ws.mart)


def staging_load_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging after the last run date was loaded twice and the second load was taken out again."""
    src, ws = run_all(spark, data_dir, "load_rollback")
    retried = run_day(spark, src, ws, run_dates(src)[-1])
    undo_load(spark, ws.staging, ws.load_paths(retried["load"]))
    return ws.staging.read(spark)


def watermark_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per pickup day that reached staging in the daily runs but never the mart.

    Every mart row comes from one staging row and keeps its pickup, so the rows lost on a day are
    the day's rows in staging less its rows in the mart.
    """
    _, ws = run_all(spark, data_dir, "watermark_loss")
    staged = ws.staging.read(spark, keep_partition=True).select(PARTITION_COLUMN, F.lit(1).alias("_n"))
    kept = read_mart(spark, ws.mart, keep_partition=True).select(PARTITION_COLUMN, F.lit(-1).alias("_n"))
    return (staged.unionByName(kept).groupBy(PARTITION_COLUMN).agg(F.sum("_n").cast("long").alias("lost"))
            .where(F.col("lost") > 0))


def _elt_sql(result: str) -> str:
    """The daily runs in SQL.  The cut-off only rises, so a loaded row enters the mart exactly when
    its pickup is above the cut-off in force at the first successful run on or after its load date."""
    cols = STAGING_COLUMN_LIST
    return f"""WITH {loaded_rows_sql()},
runs AS (SELECT run_date, bool_and(reason IS NULL) AS ok FROM drop_records GROUP BY run_date),
base AS (SELECT max(lpep_pickup_datetime) AS cut0 FROM trip_staging),
day_max AS (SELECT run_date, max(lpep_pickup_datetime) AS mx FROM loaded GROUP BY run_date),
reach AS (
  SELECT r.run_date, r.ok, greatest((SELECT cut0 FROM base),
    (SELECT max(mx) FROM day_max d WHERE d.run_date <= r.run_date)) AS m FROM runs r),
cuts AS (
  SELECT run_date, ok, coalesce(greatest((SELECT cut0 FROM base),
    (SELECT max(m) FROM reach p WHERE p.ok AND p.run_date < q.run_date)), (SELECT cut0 FROM base)) AS cut
  FROM reach q),
landed_at AS (
  SELECT l.*, (SELECT min(c.run_date) FROM cuts c WHERE c.ok AND c.run_date >= l.run_date) AS first_ok FROM loaded l),
entered AS (
  SELECT {cols} FROM trip_staging
  UNION ALL
  SELECT {cols} FROM landed_at a WHERE first_ok IS NOT NULL
    AND lpep_pickup_datetime > (SELECT cut FROM cuts c WHERE c.run_date = a.first_ok)),
grown AS (SELECT {cols} FROM trip_staging UNION ALL SELECT {cols} FROM loaded),
{mart_cte("entered", "mart")}
{result}"""


# The mart after the daily runs of every run date.
DAILY_ELT_SQL = _elt_sql("SELECT * FROM mart")
# Rows per pickup day that reached staging but never the mart.
WATERMARK_LOSS_REPORT_SQL = _elt_sql("""SELECT CAST(timezone('UTC', lpep_pickup_datetime) AS DATE) AS pickup_date,
  count(*) AS lost FROM (SELECT * FROM grown EXCEPT ALL SELECT * FROM entered) GROUP BY 1""")
# Staging after the daily runs and a retry of the last run date.
DAILY_ELT_RERUN_SQL = _elt_sql(f"""SELECT * FROM grown
UNION ALL SELECT {{cols}} FROM loaded WHERE run_date = (SELECT max(run_date) FROM runs)""").replace(
    "{cols}", "VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, RatecodeID, "
    "PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, "
    "tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge")
# The mart of all staging rows, streamed ones included.
MART_LATE_ROW_BACKFILL_SQL = f"""WITH {loaded_rows_sql()},
{checked_messages_sql()},
whole AS (SELECT {STAGING_COLUMN_LIST} FROM trip_staging UNION ALL SELECT {STAGING_COLUMN_LIST} FROM loaded
  UNION ALL SELECT {STAGING_COLUMN_LIST} FROM checked WHERE reason IS NULL),
{mart_cte("whole", "mart")}
SELECT * FROM mart"""
# Staging with every run date loaded once.
STAGING_LOAD_ROLLBACK_SQL = f"""WITH {loaded_rows_sql()}
SELECT {STAGING_COLUMN_LIST} FROM trip_staging UNION ALL SELECT {STAGING_COLUMN_LIST} FROM loaded"""
