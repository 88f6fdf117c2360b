"""Loading jobs: landing the drops, typed CSV and JSON loads, validation, lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.operators import drops
from tripwright.operators.landing import land, land_master, landed_records
from tripwright.operators.loads import QUARANTINE_COLUMNS, load_records, persist_records, recover_failed
from tripwright.operators.lookups import conform_payments, conform_zones, reload_lookup
from tripwright.operators.staging import StagingTable, deduplicate
from tripwright.plans.sql import csv_records_sql, json_records_sql, loaded_rows_sql
from tripwright.plans.workspace import Workspace
from tripwright.schema import LANDED_SCHEMA, STAGING_COLUMNS, STAGING_SCHEMA
from tripwright.session import new_run_folder
from tripwright.sources.drops import read_landed_payments, read_landed_zones
from tripwright.sources.partitioned import read_day_partitioned, write_day_partitioned
from tripwright.sources.tables import TripSources

ZONE_MASTER, PAYMENT_MASTER = "taxi_zone_lookup.csv", "payment_type.csv"


def daily_drop_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every run date's CSV and JSON files once, skipping objects already landed."""
    src = TripSources(spark, data_dir)
    ws = Workspace.fresh(spark, "landing")
    ws.seed_inventory(src)
    return land(spark, src.csv_lines, src.json_files, ws.inventory, ws.landing, ws.landing_decisions("all"))


def staging_rebuild_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rebuilt from the landing area alone, after all drops have landed there.

    Loads nothing for run dates whose load failed, and equals what the loads of the drops append.
    """
    src = TripSources(spark, data_dir)
    ws = Workspace.fresh(spark, "rebuild")
    spark.createDataFrame([], LANDED_SCHEMA).write.parquet(ws.inventory)
    land(spark, src.csv_lines, src.json_files, ws.inventory, ws.landing, ws.landing_decisions("all"))
    return rebuild_staging(spark, ws, "rebuilt")


def rebuild_staging(spark: SparkSession, ws: Workspace, label: str) -> DataFrame:
    """Load every landed drop into a new staging table, which replaces the lost one; returns its rows."""
    rebuilt = StagingTable(ws.at(f"staging-{label}"))
    load_records(spark, landed_records(spark, ws.landing), rebuilt, ws.load_paths(label))
    return rebuilt.read(spark)


def json_array_to_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every element of every `.json` array file as one compact JSON line, in order."""
    return drops.ndjson_records(TripSources(spark, data_dir).json_files)


def _load(spark: SparkSession, records: DataFrame, label: str) -> tuple[Workspace, DataFrame]:
    ws = Workspace.fresh(spark, label)
    outcome = load_records(spark, records, ws.staging, ws.load_paths(label))
    return ws, outcome


def csv_trip_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows appended by the all-or-nothing CSV loads of every run date."""
    ws, _ = _load(spark, drops.csv_records(TripSources(spark, data_dir).csv_lines), "csv_load")
    return ws.staging.read(spark)


def json_trip_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows appended by the all-or-nothing JSON loads of every run date."""
    ws, _ = _load(spark, drops.json_records(TripSources(spark, data_dir).json_files), "json_load")
    return ws.staging.read(spark)


def failed_load_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows recovered from the run dates whose CSV or JSON load failed: their good lines and records."""
    src = TripSources(spark, data_dir)
    ws = Workspace.fresh(spark, "recovery")
    recover_failed(spark, drops.drop_records(src.csv_lines, src.json_files), ws.staging, ws.load_paths("recovery"))
    return ws.staging.read(spark)


def load_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bad CSV line, JSON record and non-array `.json` file, with the first reason.

    The parsed records are written once; the bad ones, with their text, go to
    a quarantine table, and the report is read from it.
    """
    src = TripSources(spark, data_dir)
    ws = Workspace.fresh(spark, "validation")
    parsed = persist_records(spark, drops.drop_records(src.csv_lines, src.json_files), ws.at("work", "parsed"))
    quarantine = ws.at("quarantine")
    parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS) \
        .write.mode("overwrite").partitionBy("source", "run_date").parquet(quarantine)
    return spark.read.schema(parsed.select(*QUARANTINE_COLUMNS).schema).parquet(quarantine).select("source", "run_date", "file_name", "position", "reason", "column")


def late_drop_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per run date, source and days between pickup and run date, over well-typed records."""
    src = TripSources(spark, data_dir)
    return drops.lateness_counts(drops.drop_records(src.csv_lines, src.json_files))


def json_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key spellings per JSON file, with record counts and whether each names a column."""
    return drops.record_key_counts(TripSources(spark, data_dir).json_files).select(
        "run_date", "file_name", "key", "records", "in_schema")


def reload_from_landed_masters(spark: SparkSession, ws: Workspace, zones: DataFrame, payments: DataFrame) -> tuple[str, str]:
    """Land the master lists unless they have landed before, and replace both lookups from the landed objects.

    Later edits of a master list never get through.  Returns the names of the two objects.
    """
    names = []
    for master, file_name, read, path in ((conform_zones(zones), ZONE_MASTER, read_landed_zones, ws.zones),
                                          (conform_payments(payments), PAYMENT_MASTER, read_landed_payments, ws.payments)):
        names.append(land_master(spark, master, file_name, ws.inventory, ws.landing, new_run_folder(spark, "master")))
        reload_lookup(read(spark, f"{ws.landing}/{names[-1]}"), path)
    return names[0], names[1]


def lookup_zone_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the zone lookup wholly from the master list and read it back."""
    ws = Workspace.fresh(spark, "zones")
    reload_lookup(conform_zones(TripSources(spark, data_dir).zones), ws.zones)
    return spark.read.parquet(ws.zones)


def lookup_payment_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the payment lookup wholly from the master list and read it back."""
    ws = Workspace.fresh(spark, "payments")
    reload_lookup(conform_payments(TripSources(spark, data_dir).payments), ws.payments)
    return spark.read.parquet(ws.payments)


def staging_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging without exact repeats, written partitioned by UTC pickup day."""
    ws = Workspace.fresh(spark, "dedup")
    write_day_partitioned(deduplicate(TripSources(spark, data_dir).staging), ws.at("staging_dedup"), "overwrite")
    return read_day_partitioned(spark, ws.at("staging_dedup"), STAGING_SCHEMA)


# The lookups are their master lists, values unchanged.
LOOKUP_ZONE_RELOAD_SQL = "SELECT LocationID, Borough, Zone, service_zone FROM taxi_zones"
LOOKUP_PAYMENT_RELOAD_SQL = "SELECT payment_type, description FROM payment_types"
# One row per distinct staging row.
STAGING_DEDUP_SQL = "SELECT DISTINCT * FROM trip_staging"

# Landing decisions per drop file: skipped when the inventory names the object,
# rejected for a .json file that is not one array of objects, else landed.
DAILY_DROP_LANDING_SQL = r"""WITH csv_files AS (
  SELECT 'csv' AS kind, run_date, file_name, true AS valid, false AS is_json, count(*) - 1 AS n
  FROM trip_csv_lines GROUP BY run_date, file_name),
parsed AS (
  SELECT run_date, file_name, content, suffix(file_name, '.json') AS is_json,
    CAST(CASE WHEN json_valid(content) THEN content END AS JSON) AS doc FROM trip_json_files),
json_files AS (
  SELECT 'json' AS kind, run_date, file_name,
    CASE WHEN is_json THEN coalesce(json_type(doc) = 'ARRAY' AND coalesce(list_bool_and(
      list_transform(json_extract(doc, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true), false)
      ELSE true END AS valid,
    is_json,
    CASE WHEN is_json THEN json_array_length(doc)
      ELSE len(list_filter(string_split(content, chr(10)), lambda l: regexp_replace(l, '\r$', '') <> '')) END AS n
  FROM parsed),
named AS (
  SELECT *, kind || '/' || strftime(run_date, '%Y-%m-%d') || '/' || file_name AS object_name
  FROM (SELECT * FROM csv_files UNION ALL SELECT * FROM json_files)),
decided AS (
  SELECT *, CASE WHEN object_name IN (SELECT object_name FROM landed_objects) THEN 'skipped'
    WHEN NOT valid THEN 'rejected' ELSE 'landed' END AS status FROM named)
SELECT kind, run_date, file_name, object_name, status, status = 'landed' AND is_json AS converted,
  CAST(CASE WHEN status = 'landed' THEN n END AS BIGINT) AS records
FROM decided"""

# Key spellings per JSON drop file: keys of every object record, counted once per record.
JSON_KEY_DRIFT_SQL = r"""WITH parsed AS (
  SELECT run_date, file_name, content, suffix(file_name, '.json') AS is_json,
    CAST(CASE WHEN json_valid(content) THEN content END AS JSON) AS doc FROM trip_json_files),
lines AS (
  SELECT run_date, file_name, unnest(string_split(content, chr(10))) AS line FROM parsed WHERE NOT is_json),
recs AS (
  SELECT run_date, file_name, unnest(json_extract(doc, '$[*]')) AS rec
  FROM parsed WHERE is_json AND json_type(doc) = 'ARRAY'
  UNION ALL
  SELECT run_date, file_name, CAST(CASE WHEN json_valid(line) THEN line END AS JSON) FROM lines),
keyed AS (
  SELECT run_date, file_name, unnest(list_distinct(json_keys(rec))) AS key FROM recs WHERE json_type(rec) = 'OBJECT')
SELECT run_date, file_name, key, count(*) AS records,
  lower(key) IN ('vendorid', 'lpep_pickup_datetime', 'lpep_dropoff_datetime', 'store_and_fwd_flag', 'ratecodeid',
    'pulocationid', 'dolocationid', 'passenger_count', 'trip_distance', 'fare_amount', 'extra', 'mta_tax',
    'tip_amount', 'tolls_amount', 'ehail_fee', 'improvement_surcharge', 'total_amount', 'payment_type', 'trip_type',
    'congestion_surcharge') AS in_schema
FROM keyed GROUP BY run_date, file_name, key"""


def _loaded_sql(source: str) -> str:
    return f"WITH {loaded_rows_sql()}\nSELECT {', '.join(STAGING_COLUMNS)} FROM loaded WHERE source = '{source}'"


# The CSV load: typed data lines of every run date whose lines all type.
CSV_TRIP_LOAD_SQL = _loaded_sql("csv")
# The JSON load: typed records of every run date whose files and records are all good.
JSON_TRIP_LOAD_SQL = _loaded_sql("json")


# The CSV and JSON loads together.
STAGING_REBUILD_FROM_LANDING_SQL = f"WITH {loaded_rows_sql()}\nSELECT {', '.join(STAGING_COLUMNS)} FROM loaded"


# Good lines and records of the run dates that have a bad one.
FAILED_LOAD_RECOVERY_SQL = f"""WITH {loaded_rows_sql()}
SELECT {', '.join(STAGING_COLUMNS)} FROM drop_records
WHERE reason IS NULL AND (source, run_date) NOT IN (SELECT (source, run_date) FROM good_dates)"""


def _validation_sql() -> str:
    return f"""WITH {csv_records_sql()},
{json_records_sql()}
SELECT source, run_date, file_name, position, reason, "column" FROM csv_records WHERE reason IS NOT NULL
UNION ALL
SELECT source, run_date, file_name, position, reason, "column" FROM json_records WHERE reason IS NOT NULL"""


# Every bad CSV line, JSON record and non-array .json file with its first reason.
LOAD_VALIDATION_REPORT_SQL = _validation_sql()


def _late_sql() -> str:
    return f"""WITH {loaded_rows_sql()}
SELECT run_date, source, CAST(run_date - CAST(timezone('UTC', lpep_pickup_datetime) AS DATE) AS INTEGER) AS lag_days,
  count(*) AS trips
FROM drop_records WHERE reason IS NULL GROUP BY ALL"""


# Well-typed records per run date, source and days from pickup to run date.
LATE_DROP_ROWS_SQL = _late_sql()

# Elements of every .json single-array file as compact JSON text, with their 0-based position.
JSON_ARRAY_TO_NDJSON_SQL = r"""WITH parsed AS (
  SELECT run_date, file_name, CAST(CASE WHEN json_valid(content) THEN content END AS JSON) AS doc
  FROM trip_json_files WHERE suffix(file_name, '.json')),
lists AS (SELECT run_date, file_name, json_extract(doc, '$[*]') AS items FROM parsed WHERE json_type(doc) = 'ARRAY')
SELECT run_date, file_name, CAST(unnest(range(len(items))) AS BIGINT) AS ordinal,
  CAST(unnest(items) AS VARCHAR) AS record FROM lists"""
