"""Staging after every batch load and the stream, and its partition counts by origin."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwright.operators import drops
from tripwright.operators.loads import load_records
from tripwright.operators.staging import partition_counts
from tripwright.plans.sql import checked_messages_sql, loaded_rows_sql
from tripwright.plans.streams import ingest_targets, messages_of
from tripwright.plans.workspace import Workspace
from tripwright.schema import STAGING_COLUMNS
from tripwright.sources.tables import TripSources
from tripwright.streaming.ingest import ingest_available


def filled_staging(spark: SparkSession, data_dir: str, label: str) -> Workspace:
    """Staging seeded with the given rows, grown by every CSV and JSON load and the stream."""
    src = TripSources(spark, data_dir)
    ws = Workspace.fresh(spark, label)
    ws.seed_staging(src)
    load_records(spark, drops.drop_records(src.csv_lines, src.json_files), ws.staging, ws.load_paths("drops"))
    ingest_available(spark, messages_of(spark, data_dir), ingest_targets(ws))
    return ws


def staging_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """All staging rows of every origin, duplicates kept."""
    return filled_staging(spark, data_dir, "staging_union").staging.read(spark)


def staging_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per UTC pickup-day partition of staging and origin."""
    ws = filled_staging(spark, data_dir, "partition_counts")
    return partition_counts(ws.staging.read_tagged(spark, keep_partition=True)).select("pickup_date", "origin", "rows")


def _union_sql(tagged: bool) -> str:
    cols = ", ".join(STAGING_COLUMNS)
    body = (f"WITH {loaded_rows_sql()},\n{checked_messages_sql()},\n"
            f"staged AS (SELECT 'staging' AS origin, {cols} FROM trip_staging\n"
            f"  UNION ALL SELECT source, {cols} FROM loaded\n"
            f"  UNION ALL SELECT 'stream', {cols} FROM checked WHERE reason IS NULL)\n")
    if tagged:
        return (body + "SELECT CAST(timezone('UTC', lpep_pickup_datetime) AS DATE) AS pickup_date, origin, "
                       "count(*) AS rows FROM staged GROUP BY 1, 2")
    return body + f"SELECT {cols} FROM staged"


# Staging after every load and the stream: given rows, loaded CSV and JSON rows, streamed rows.
STAGING_UNION_ALL_SQL = _union_sql(tagged=False)
# Rows of that staging per UTC pickup day and origin.
STAGING_PARTITION_COUNTS_SQL = _union_sql(tagged=True)
